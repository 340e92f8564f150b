"""DuckDB reference queries for the corpus jobs, where their logic can be expressed in SQL."""

_WORDS = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+')"""

DOCUMENT_DUPLICATES = f"""
    WITH RECURSIVE
    texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 4, 1) + 1),
            lambda place: array_to_string(words[place:place + 4], ' '))) AS shingle
        FROM texts WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    overlap AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT one, other
        FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 75 * (a.size + b.size - common)),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id,
           min(reached) = doc_id AS kept
    FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size"""

_INTEGER_VECTORS = """
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"""

EMBEDDING_MATCHES = f"""
    WITH points AS MATERIALIZED ({_INTEGER_VECTORS}),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM points q JOIN points c ON c.vec_id <> q.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 5"""

TRAINING_TRIPLES = f"""
    WITH points AS MATERIALIZED ({_INTEGER_VECTORS} AND label IS NOT NULL),
    scores AS (
        SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS same_label,
               list_dot_product(a.vector, c.vector)::BIGINT AS score
        FROM points a JOIN points c ON c.vec_id <> a.vec_id WHERE a.vec_id % 100 = 0),
    positives AS (
        FROM scores WHERE same_label
        QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
    SELECT anchor_id, p.vec_id AS positive_id,
           (row_number() OVER (
                PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
           n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
    FROM positives p JOIN scores n USING (anchor_id)
    WHERE NOT n.same_label AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
    QUALIFY rank <= 5"""

NUMBERED_TURNS = """
    SELECT conv_id, coalesce(role, '') AS role, coalesce(text, '') AS text,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, {ties}) AS depth
    FROM conversations"""

# Builds the prefix trie from a `steps` table with the same schema as `NUMBERED_TURNS`.
PREFIX_TRIE_QUERY = """
    WITH prefixes AS (
        SELECT conv_id, depth, strlen(text) AS size,
               string_agg(md5(role) || md5(text), '') OVER (
                   PARTITION BY conv_id ORDER BY depth) AS prefix
        FROM steps
        UNION ALL SELECT DISTINCT conv_id, 0, 0, '' FROM conversations),
    members AS (SELECT *, depth = max(depth) OVER (PARTITION BY conv_id) AS ends FROM prefixes),
    nodes AS (
        SELECT prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
               (count(*) - 1) * min(size) AS saved,
               CASE WHEN depth > 0 THEN left(prefix, 64 * (depth - 1)) END AS parent,
               sha256(coalesce(
                   string_agg(conv_id, ',' ORDER BY conv_id) FILTER (ends), '')) AS ends_sha256
        FROM members GROUP BY prefix, depth),
    counted AS (
        SELECT nodes.*, coalesce(children, 0) AS n_children
        FROM nodes LEFT JOIN (
            SELECT parent AS prefix, count(*) AS children FROM nodes GROUP BY parent)
        USING (prefix)),
    subtrees AS (
        SELECT left(below, 64 * top) AS prefix, count_if(n_children = 0)::BIGINT AS n_leaves,
               sum(saved)::BIGINT AS saved_tokens
        FROM (SELECT prefix AS below, n_children, saved, unnest(range(depth + 1)) AS top
              FROM counted)
        GROUP BY ALL)
    SELECT c.conv_id, c.depth, p.conv_id AS parent_conv_id, c.n_convs, n_children, n_leaves,
           saved_tokens, c.ends_sha256
    FROM counted c JOIN subtrees s ON s.prefix = c.prefix
    LEFT JOIN nodes p ON p.prefix = c.parent"""

_TURNS_BY_DIGEST = NUMBERED_TURNS.format(
    ties="coalesce(role, ''), sha256(coalesce(text, ''))"
)

SHARED_OPENINGS = f"WITH steps AS ({_TURNS_BY_DIGEST}) FROM ({PREFIX_TRIE_QUERY})"
