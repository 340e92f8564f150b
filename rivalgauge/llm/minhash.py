"""Near-duplicate text detection using bottom-k MinHash sketches of word shingles.

All shingles are hashed with one 64-bit function, and a text's sketch is its `k` smallest hashes.

1. Texts with identical shingle sets are collapsed to one representative.
2. Each retained hash has a posting list. Similar sketches share so many hashes that a text only
   needs to be indexed under its rarest ones, which keeps boilerplate out of the index.
3. Posting lists are merged by `leader`, the smallest id that retains the hash, so the many lists
   of one duplicate cluster become a few candidate groups. Only candidates are read a second time.
4. Each task processes a bounded block of a group. It estimates similarity from the union of two
   sketches, verifies it on the full sets, and emits a spanning forest rather than all pairs.
5. A large group is hash-partitioned twice into small blocks, which connects a duplicate cluster
   of any size in linear time.
6. If several components remain, a prefix filter on the full sets prunes texts that cannot match
   another component, such as those that only share a template. The remaining texts outside the
   group's largest component are compared with all others.

There are no false positives, and a match exactly at the threshold is missed with probability
below 1 in 100,000.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rivalgauge.llm.arrays import (
    to_binary_array,
    to_list_array,
    distinct,
    from_binary_array,
    merge_components,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)
from rivalgauge.llm.texts import map_texts, split_ascii_words, text_slices
from rivalgauge.operators.graphs import connected_components
from rivalgauge.operators.groups import join_summary
from rivalgauge.sources.folders import stored

BROADCAST_IDS = 4_000_000

# Number of standard errors by which an estimate may fall below the threshold.
_TOLERANCE = 4.6
# First-pass blocks only need to overlap, so they are smaller than full blocks by this factor.
_FIRST_BLOCK_DIVISOR = 16
_SLICE_BYTES = 2 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHashConfig:
    """Near-duplicate matching criteria and per-task block size limits.

    `threshold` is the minimum Jaccard similarity between two sets of `words`-word shingles. A block
    holds about `block_texts` texts or `block_shingles` shingles, whichever is reached first.
    """

    words: int = 5
    threshold: float = 0.75
    k: int = 64
    block_texts: int = 1024
    block_shingles: int = 1 << 20

    def least_estimates(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum similarity estimate expected of a true match, for each set size."""
        unsampled_fraction = np.maximum(
            0, 1 - self.k * self.threshold / np.maximum(sizes, 1)
        )
        std_error = np.sqrt(
            self.threshold * (1 - self.threshold) / self.k * unsampled_fraction
        )
        return np.maximum(self.threshold - _TOLERANCE * std_error - 1e-9, 1e-9)


def _hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = split_ascii_words(texts)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that one with fewer than `width` words still forms a single shingle.
    starts = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = words.hashes()[words.indices]
    hashes = np.zeros(starts[-1], np.uint64)
    for step in range(width):
        hashes += padded[step : step + len(hashes)]
        hashes *= _MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    ends = starts[:-1] + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        distinct(hashes[start:end].view(np.int64)) for start, end in zip(starts, ends)
    ]


def _sketches(texts: DataFrame, how: MinHashConfig) -> DataFrame:
    """Compute each text's sketch and `needed`, the minimum sketch overlap for a match."""

    def sketch_batch(batch: pa.Array) -> Sequence[pa.Array | np.ndarray]:
        sets = _hash_shingles(batch, how.words)
        sizes = np.array([len(shingles) for shingles in sets])
        sketch_sizes = np.minimum(sizes, how.k)
        return (
            sizes,
            pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets]),
            np.ceil(how.least_estimates(sizes) * sketch_sizes).astype(np.int32),
            to_list_array(
                np.concatenate([shingles[: how.k] for shingles in sets]),
                lengths_to_offsets(sketch_sizes),
            ),
        )

    schema = "n_shingles bigint, fingerprint binary, needed int, sketch array<bigint>"
    return map_texts(texts, sketch_batch, schema, _SLICE_BYTES)


def _build_shingle_sets(texts: DataFrame, how: MinHashConfig) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> Sequence[pa.Array]:
        sets = _hash_shingles(batch, how.words)
        return [
            to_binary_array(
                np.concatenate(sets),
                lengths_to_offsets([len(shingles) for shingles in sets]),
            )
        ]

    return map_texts(texts, shingle_batch, "shingles binary", _SLICE_BYTES)


def _blocks(how: MinHashConfig, condition: Column, divisor: int = 1) -> Column:
    """Return an aggregate counting the blocks needed for a group's rows that match `condition`."""
    texts_per_block = max(how.block_texts // divisor, 8)
    fraction = greatest(
        lit(1 / texts_per_block), col("n_shingles") / how.block_shingles
    )
    return ceil(F.sum(when(condition, least(fraction, lit(1.0))).otherwise(0))).cast(
        "int"
    )


def _build_candidate_groups(sketches: DataFrame, how: MinHashConfig) -> DataFrame:
    """Return the `id` and `n_shingles` of each `leader`'s texts, with the group's `blocks` count.

    If two sketches share `needed` hashes, the rarest of these is not among the `needed - 1` most
    common hashes of either. Both are indexed under it, so both end up in its leader's group.
    """
    postings = sketches.select(
        "id", "n_shingles", "needed", explode("sketch").alias("value")
    )
    stats = postings.groupBy("value").agg(
        count("*").alias("texts"), F.min("id").alias("leader")
    )
    by_frequency = sort_array(collect_list(struct("texts", "value", "leader")))
    prefix_length = greatest(size("shared") - col("needed") + 1, lit(0))
    leaders = array_distinct(F.slice("shared.leader", 1, prefix_length))
    members = stored(
        postings.join(stored(stats.filter(col("texts") > 1)), "value")
        .groupBy("id", "n_shingles", "needed")
        .agg(by_frequency.alias("shared"))
        .select("id", "n_shingles", explode(leaders).alias("leader"))
    )
    num_blocks = _blocks(how, lit(True), _FIRST_BLOCK_DIVISOR)
    sizes = members.groupBy("leader").agg(
        count("*").alias("texts"), num_blocks.alias("blocks")
    )
    return join_summary(
        members, sizes.filter(col("texts") > 1).drop("texts"), ["leader"]
    )


class _ShingleBlock:
    """The shingle sets processed by one task, with shingles dictionary-encoded in hash order."""

    def __init__(self, sets: pa.Array, how: MinHashConfig) -> None:
        hashes, self._offsets = from_binary_array(sets, "i8")
        unique_hashes, self._shingles = np.unique(hashes, return_inverse=True)
        self._sizes = np.diff(self._offsets)
        sentinel = len(unique_hashes)
        sketch_sizes = np.minimum(self._sizes, how.k)
        self._sketches = np.full((len(sets), how.k), sentinel, np.int32)
        bottom_k = self._shingles[concat_ranges(self._offsets[:-1], sketch_sizes)]
        self._sketches[np.arange(how.k) < sketch_sizes[:, None]] = bottom_k
        self._cutoffs = np.where(
            self._sizes > how.k, self._sketches[:, -1], sentinel - 1
        )
        self._least_estimates = how.least_estimates(self._sizes)
        self._threshold = Fraction(how.threshold).limit_denominator()
        self._is_own = np.zeros(sentinel + 1, bool)

    def linked(self, one: int, others: np.ndarray) -> np.ndarray:
        """Return the `others` that match `one` by estimated and then exact Jaccard similarity."""
        shingles = self._shingles[self._offsets[one] : self._offsets[one + 1]]
        self._is_own[shingles] = True
        others = others[self._estimates(one, others) >= self._least_estimates[one]]
        sizes = self._sizes[others]
        is_shared = self._is_own[
            self._shingles[concat_ranges(self._offsets[others], sizes)]
        ]
        self._is_own[shingles] = False
        overlap = np.diff(lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)])
        union = sizes + len(shingles) - overlap
        return others[
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        ]

    def _estimates(self, one: int, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between `one` and each of `others`.

        Up to the lower of their cutoffs, two sketches hold a uniform sample of the union.
        """
        other_sketches = self._sketches[others]
        cutoffs = np.minimum(self._cutoffs[others], self._cutoffs[one])
        overlap = self._is_own[other_sketches].sum(axis=1)
        sample_sizes = np.searchsorted(self._sketches[one], cutoffs, "right")
        return overlap / (
            sample_sizes + (other_sketches <= cutoffs[:, None]).sum(axis=1) - overlap
        )


def _forests(dealt: DataFrame, sets: DataFrame, how: MinHashConfig) -> DataFrame:
    """Return spanning forest edges (`node`, `lesser`) joining the matching components per `tile`.

    If a tile has rows flagged `across`, they are compared with its unflagged rows; otherwise all
    rows are compared with each other.
    """

    def build_forest(tile: pa.Table) -> pa.Table:
        block = _ShingleBlock(tile["shingles"].combine_chunks(), how)
        is_right = tile["across"].to_numpy()
        initial = tile["component"].to_numpy()
        right_rows = np.flatnonzero(is_right)
        labels = initial.copy()
        for row in np.flatnonzero(~is_right):
            candidates = (
                right_rows if len(right_rows) else np.arange(row + 1, len(labels))
            )
            candidates = candidates[labels[candidates] != labels[row]]
            if len(candidates):
                merge_components(labels, np.append(block.linked(row, candidates), row))
        return pa.table(
            {"node": initial[labels != initial], "lesser": labels[labels != initial]}
        )

    tiles = dealt.select("leader", "tile", "across", "component", "id").join(sets, "id")
    return tiles.groupBy("leader", "tile").applyInArrow(
        build_forest, "node bigint, lesser bigint"
    )


def _tile_id(high: Column, low: Column) -> Column:
    return shiftleft(high.cast("bigint"), 32) + low


def _assign_initial_tiles(groups: DataFrame) -> DataFrame:
    salts = sequence(lit(1), least("blocks", lit(2)))
    tiles = transform(
        salts, lambda salt: _tile_id(salt, pmod(xxhash64(salt, "id"), "blocks"))
    )
    return groups.withColumns(
        {"component": col("id"), "across": lit(False)}
    ).withColumn("tile", explode(tiles))


def _build_postings(sets: DataFrame) -> DataFrame:
    """Return one row per text and shingle `value`, with `id`, `component` and `n_shingles`."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["shingles"], _SLICE_BYTES):
                values, offsets = from_binary_array(batch["shingles"][chunk], "i8")
                texts = batch[chunk].select(["id", "component"])
                texts = texts.append_column("n_shingles", pa.array(np.diff(offsets)))
                yield texts.take(offsets_to_run_ids(offsets)).append_column(
                    "value", pa.array(values)
                )

    return sets.mapInArrow(
        explode_shingles, "id bigint, component bigint, n_shingles bigint, value bigint"
    )


def _apply_prefix_filter(
    members: DataFrame, sets: DataFrame, how: MinHashConfig
) -> DataFrame:
    """Return the members that may still match another component, with no false negatives.

    Uses the prefix filter of Chaudhuri et al. (2006), with shingles ordered rarest first: two
    matching texts both have their rarest shared shingle in their prefixes, and their size classes
    differ by at most one.
    """
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    mixed_groups = members.groupBy("leader").agg(is_mixed).filter("is_mixed")
    members = stored(join_summary(members, mixed_groups, ["leader"], "left_semi"))
    postings = _build_postings(
        stored(members.select("id", "component").distinct().join(sets, "id"))
    )
    stats = (
        postings.groupBy("value")
        .agg(count("*").alias("texts"), is_mixed)
        .filter("is_mixed")
    )
    min_overlap = ceil(how.threshold * col("n_shingles") - 1e-6)
    prefix_length = greatest(size("shared") - min_overlap + 1, lit(0)).cast("int")
    size_class = floor(log(1.01 / how.threshold, col("n_shingles")))
    prefixes = stored(
        postings.join(stored(stats), "value")
        .groupBy("id", "component", "n_shingles")
        .agg(sort_array(collect_list(struct("texts", "value"))).alias("shared"))
        .withColumn("value", explode(F.slice("shared.value", 1, prefix_length)))
        .withColumn("size_class", explode(array(size_class, size_class + 1)))
        .select("id", "component", xxhash64("value", "size_class").alias("list"))
    )
    mixed_buckets = prefixes.groupBy("list").agg(is_mixed).filter("is_mixed")
    ids = (
        join_summary(prefixes, mixed_buckets, ["list"], "left_semi")
        .select("id")
        .distinct()
    )
    return stored(members.join(ids, "id", "left_semi"))


def _assign_remaining_tiles(members: DataFrame, how: MinHashConfig) -> DataFrame:
    """Pair each block of texts outside the group's largest component with every block."""
    sizes = members.groupBy("leader", "component").count()
    largest = F.max(struct("count", "component"))["component"].alias("main")
    members = stored(
        join_summary(members, sizes.groupBy("leader").agg(largest), ["leader"])
    )
    is_minor = col("component") != col("main")
    block_counts = members.groupBy("leader").agg(
        _blocks(how, is_minor).alias("stray_blocks"),
        _blocks(how, ~is_minor).alias("main_blocks"),
    )
    minor_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    block = col("block")
    id_hash = xxhash64("id")
    block_id = when(is_minor, pmod(id_hash, minor_blocks)).otherwise(
        minor_blocks + pmod(id_hash, main_blocks)
    )
    last_partner = (
        when(is_minor, minor_blocks + main_blocks).otherwise(minor_blocks) - 1
    )
    return (
        join_summary(members, block_counts.filter(minor_blocks > 0), ["leader"])
        .withColumn("block", block_id)
        .withColumn("partner", explode(sequence(lit(0), last_partner)))
        .withColumn(
            "tile", _tile_id(least(block, "partner"), greatest(block, "partner"))
        )
        .withColumn("across", block > col("partner"))
    )


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's `component` with the smallest component id it is connected to."""
    joined = df.join(components, col("component") == col("node"), "left")
    return joined.withColumn("component", coalesce("least", "component")).drop(
        "node", "least"
    )


def _filter_by_ids(
    docs: DataFrame, id_column: str, ids: DataFrame, how: str
) -> DataFrame:
    """Filter `docs` by a column of ids. Texts are shuffled only if `ids` is too big to broadcast."""
    ids = stored(ids.toDF("id").distinct())
    right = broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return docs.join(right, docs[id_column] == right["id"], how)


def _assign_components(
    docs: DataFrame, how: MinHashConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return the `id`, `n_shingles` and connected `component` of every row."""
    texts = docs.select(col(id_column).cast("bigint"), text_column).toDF("id", "text")
    sketches = stored(_sketches(texts, how))
    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "needed", "sketch")
    ]
    representatives = stored(
        sketches.filter(col("id").isNotNull() & (col("n_shingles") > 0))
        .groupBy("fingerprint")
        .agg(F.min("id").alias("id"), *sketch_aggs)
    )
    groups = stored(_build_candidate_groups(representatives, how))
    candidates = _filter_by_ids(texts, "id", groups.select("id"), "left_semi")
    sets = stored(_build_shingle_sets(candidates.distinct(), how))

    components = connected_components(
        _forests(_assign_initial_tiles(groups), sets, how)
    )
    labels = representatives.select("fingerprint", col("id").alias("component"))
    labels = _relabel_components(labels, components)
    large_groups = groups.filter(col("blocks") > 1).withColumn("component", col("id"))
    if not large_groups.isEmpty():
        tiles = _assign_remaining_tiles(
            _apply_prefix_filter(
                _relabel_components(large_groups, components), sets, how
            ),
            how,
        )
        labels = _relabel_components(
            labels, connected_components(_forests(tiles, sets, how))
        )
    component = when(col("id").isNotNull(), coalesce("component", "id"))
    return sketches.join(labels, "fingerprint", "left").select(
        "id", "n_shingles", component.alias("component")
    )


def find_near_duplicates(
    docs: DataFrame,
    how: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's integer id, `n_shingles`, `component_id` and `kept` flag.

    The full text is tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer words
    than the shingle width forms a single shingle. `component_id` is the smallest id in the
    connected component, and that document is the one kept. The similarity threshold is inclusive.

    Rows with a null or blank text match nothing and are kept, as are rows with a null id, whose
    `component_id` is null. Duplicate rows produce one output row. An id should identify one text;
    if it maps to several, each gets its own result. Other columns are ignored, and empty input
    produces empty output.
    """
    return (
        _assign_components(docs, how, id_column, text_column)
        .distinct()
        .select(
            col("id").alias(id_column),
            "n_shingles",
            col("component").alias("component_id"),
            col("id").eqNullSafe(col("component")).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    how: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that `find_near_duplicates` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated. All rows with a null id are kept.
    """
    is_kept = bool_or(col("id") == col("component")).alias("kept")
    duplicate_ids = stored(
        _assign_components(docs, how, id_column, text_column)
        .groupBy("id")
        .agg(is_kept, count("id").alias("rows"))
        .filter(~col("kept") | (col("rows") > 1))
    )
    unique_docs = _filter_by_ids(
        docs, id_column, duplicate_ids.select("id"), "left_anti"
    )
    repeated_docs = _filter_by_ids(
        docs, id_column, duplicate_ids.filter("kept").select("id"), "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates([id_column, text_column]))
