"""Hard negative mining for contrastive training, with exact scores from lookup tables.

Scoring uses the Method of Four Russians (Arlazarov et al., 1970). Each candidate is stored as the
bit planes of its integer components, one byte per group of eight dimensions. For each group, an
anchor precomputes the sums of all 256 subsets of its eight components. One byte lookup then gives
the inner product with one plane of one group, and shifting and adding gives the full score.

Candidates are packed once and sharded by label. Anchors first search the shards of their own label
for positives. Negatives that score just below those can be in any shard, so the packed shards are
then compacted, and each anchor is sent once per compacted shard rather than once per original
shard. Only the top-k results per anchor from each compacted shard are shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from rivalgauge.llm.arrays import (
    chunks,
    lengths_to_offsets,
    offsets_to_run_ids,
    position_in_run,
    concat_ranges,
    run_start_mask,
)
from rivalgauge.llm.shards import (
    BLOCK_SIZE,
    SHARD_SIZE,
    Arrays,
    balanced_shard_size,
    index_shards,
    compact_shards,
    visit_shards,
)
from rivalgauge.llm.vectors import (
    SCALE,
    integer_matrix,
    quantize_vectors,
    smallest_int_dtype,
)
from rivalgauge.operators.groups import top_rows
from rivalgauge.sources.folders import stored

_GROUP = 8
_ANCHORS_AT_ONCE = 32
_CANDIDATES_AT_ONCE = 2048

_POSITIVES = "anchor_id bigint, positive_id bigint, positive_score bigint"
_NEGATIVES = f"{_POSITIVES}, negative_id bigint, negative_score bigint"


def to_bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Pack integer vectors into two's complement bit planes, sign plane first.

    The result is a byte array indexed by (plane, group, vector).
    """
    num_bits = int(np.maximum(vectors, ~vectors).max(initial=0)).bit_length() + 1
    planes = [vectors.T >> bit & 1 for bit in reversed(range(num_bits))]
    return np.ascontiguousarray([np.packbits(plane, 0, "little") for plane in planes])


def build_subset_sum_tables(anchors: np.ndarray) -> np.ndarray:
    """Return the subset sums of each anchor's components, indexed by (group, bitmask, anchor)."""
    num_groups = math.ceil(anchors.shape[1] / _GROUP)
    dtype = smallest_int_dtype(np.abs(anchors, dtype=np.int64).sum(axis=1).max())
    components = np.zeros((num_groups * _GROUP, 1, len(anchors)), dtype)
    components[: anchors.shape[1], 0] = anchors.T
    tables = np.zeros((num_groups, 1, len(anchors)), dtype)
    for bit in range(_GROUP):
        tables = np.concatenate([tables, tables + components[bit::_GROUP]], axis=1)
    return tables


def compute_inner_products(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return exact inner products, with one row per anchor and one column per candidate."""
    num_anchors = tables.shape[2]
    num_candidates = planes.shape[2]
    fits_32_bits = 8 * tables.itemsize + len(planes) < 32
    scores = np.empty(
        (num_anchors, num_candidates), np.int32 if fits_32_bits else np.int64
    )
    for chunk in chunks(num_candidates, _CANDIDATES_AT_ONCE):
        total = np.zeros((chunk.stop - chunk.start, num_anchors), scores.dtype)
        for plane_index, plane in enumerate(planes[:, :, chunk]):
            product = np.zeros(total.shape, tables.dtype)
            for table, bitmasks in zip(tables, plane):
                product += table.take(bitmasks, axis=0)
            total <<= 1
            total += product if plane_index else -product
        scores[:, chunk] = total.T
    return scores


def _pack_shard(shard: pa.Table) -> Arrays:
    columns = {name: shard[name].to_numpy() for name in ("id", "label")}
    return columns | {"planes": to_bit_planes(integer_matrix(shard["vector"]))}


def _merge_shards(shards: Sequence[Arrays]) -> Arrays:
    """Merge shards into one sorted by id, sign-extending them to a common bit width."""
    num_bits = max(len(shard["planes"]) for shard in shards)

    def sign_extend(planes: np.ndarray) -> np.ndarray:
        return planes.take(
            np.arange(len(planes) - num_bits, len(planes)), axis=0, mode="clip"
        )

    ids, labels = (
        np.concatenate([shard[name] for shard in shards]) for name in ("id", "label")
    )
    planes = np.concatenate([sign_extend(shard["planes"]) for shard in shards], axis=2)
    order = ids.argsort()
    return {
        "id": ids[order],
        "label": labels[order],
        "planes": planes.take(order, axis=2),
    }


def _iter_score_batches(
    shard: Arrays, block: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield batches of anchors with their candidate scores and a same-label mask."""
    for chunk in chunks(len(block), _ANCHORS_AT_ONCE):
        anchors = block[chunk]
        scores = compute_inner_products(
            build_subset_sum_tables(integer_matrix(anchors["vector"])), shard["planes"]
        )
        yield anchors, scores, anchors["label"].to_numpy()[:, None] == shard["label"]


def _top_k_indices(
    scores: np.ndarray, eligible: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `count` eligible scores.

    Ties are broken by lowest column index.
    """
    masked = np.where(eligible, scores, np.iinfo(scores.dtype).min)
    kth = max(scores.shape[1] - count, 0)
    masked.partition(kth, axis=1)
    rows, columns = np.nonzero(eligible & (scores >= masked[:, [kth]]))
    order = np.lexsort((-scores[rows, columns], rows))
    order = order[position_in_run(run_start_mask(rows)) < count]
    return rows[order], columns[order]


def _find_positives(count: int, shard: Arrays, block: pa.Table) -> pa.Table:
    results = []
    for anchors, scores, same_label in _iter_score_batches(shard, block):
        ids = anchors["id"].to_numpy()
        rows, columns = _top_k_indices(
            scores, same_label & (ids[:, None] != shard["id"]), count
        )
        top_k = [
            ids[rows],
            shard["id"][columns],
            scores[rows, columns].astype(np.int64),
        ]
        results.append(pa.table(top_k, ["anchor_id", "positive_id", "positive_score"]))
    return pa.concat_tables(results)


def _top_k_per_band(
    scores: np.ndarray,
    eligible: np.ndarray,
    least: np.ndarray,
    most: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each band's top `count` eligible scores and the number per band.

    Only scores within the overall range of the bands are sorted, and each band is a contiguous
    slice of the sorted scores. Ties are broken by lowest index.
    """
    candidates = np.flatnonzero(
        eligible & (scores >= int(least.min())) & (scores <= int(most.max()))
    )
    ranked = candidates[np.argsort(-scores[candidates], kind="stable")]
    negated = -scores[ranked]
    starts = negated.searchsorted(-most, "left")
    counts = np.minimum(negated.searchsorted(-least, "right") - starts, count)
    return ranked[concat_ranges(starts, counts)], counts


def _find_negatives(count: int, shard: Arrays, block: pa.Table) -> pa.Table:
    band_lists = block["bands"].combine_chunks()
    bands = pa.Table.from_struct_array(band_lists.flatten())
    split_indices = np.cumsum(band_lists.value_lengths())[:-1]
    bounds = (
        np.split(bands[name].to_numpy(), split_indices) for name in ("least", "most")
    )
    rows = (
        row
        for _, scores, same_label in _iter_score_batches(shard, block)
        for row in zip(scores, ~same_label)
    )
    results = []
    for (scores, other_label), min_scores, max_scores in zip(rows, *bounds):
        indices, counts = _top_k_per_band(
            scores, other_label, min_scores, max_scores, count
        )
        results.append((counts, shard["id"][indices], scores[indices].astype(np.int64)))
    counts, ids, scores = map(np.concatenate, zip(*results))
    return (
        bands.drop_columns(["least", "most"])
        .take(offsets_to_run_ids(lengths_to_offsets(counts)))
        .append_column("negative_id", [ids])
        .append_column("negative_score", [scores])
    )


def _compute_score_bands(positives: DataFrame, percents: tuple[int, int]) -> DataFrame:
    """Collect each positive's score range for negatives by anchor, dropping empty ranges."""
    lower, upper = (
        col("positive_score").cast("decimal(19)") * pct / 100 for pct in percents
    )
    bounds = {"least": ceil(lower).cast("bigint"), "most": floor(upper).cast("bigint")}
    bands = positives.withColumns(bounds).filter(col("least") <= col("most"))
    anchor_bands = bands.groupBy("anchor_id").agg(
        collect_list(struct("*")).alias("bands")
    )
    return anchor_bands.withColumnRenamed("anchor_id", "id")


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    num_positives: int = 5,
    num_negatives: int = 5,
    percents: tuple[int, int] = (80, 100),
    scale: float = SCALE,
    shard_size: int = SHARD_SIZE,
    block_size: int = BLOCK_SIZE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor-positive pair, find rows with other labels that score nearly as high.

    The score is the integer inner product with the anchor, with each component x quantized to
    floor(`scale` * x). Rows are ranked by descending score, with ties broken by lowest id. An
    anchor's positives are the top `num_positives` other rows with the same label. Each positive
    gets the top `num_negatives` rows with other labels that score between the two `percents` of its
    score, inclusive. By default, a positive that scores below zero therefore gets none. Returns
    `anchor_id`, `positive_id`, 1-based `rank`, `negative_id`, `positive_score` and
    `negative_score`.

    Labels may be of any type. Only vectors of the same dimension are compared, and zero or empty
    vectors score 0. A row is excluded if its id, label or vector is null, a component is null or
    non-finite, or its scaled norm is at least 2^31. Rows are deduplicated by id, keeping the
    greatest row. Other columns are ignored. If either input is empty, so is the result.
    """
    if min(num_positives, num_negatives) < 1:
        raise ValueError("mining needs at least one positive and one negative")

    def select_labelled(df: DataFrame) -> DataFrame:
        selected = df.select(col(id_column).cast("bigint"), vector_column, label_column)
        return selected.toDF("id", "vector", "name").filter(col("name").isNotNull())

    label_names = select_labelled(vectors).select("name").distinct()
    label_ids = stored(label_names.withColumn("label", monotonically_increasing_id()))

    def prepare_vectors(df: DataFrame) -> DataFrame:
        encoded = (
            quantize_vectors(select_labelled(df), scale)
            .join(label_ids, "name")
            .drop("name")
        )
        return stored(encoded.withColumn("dimensions", F.size("vector")))

    candidates = prepare_vectors(vectors)
    queries = prepare_vectors(anchors)
    num_candidates = candidates.count()
    size = balanced_shard_size(candidates, num_candidates, shard_size)
    label_bucket = pmod(xxhash64("label"), lit(max(1, num_candidates // size))).cast(
        "int"
    )
    shards = index_shards(
        candidates.withColumn("region", label_bucket), _pack_shard, size
    )

    probes = queries.withColumn("region", label_bucket)
    matches = visit_shards(
        shards, probes, partial(_find_positives, num_positives), _POSITIVES, block_size
    )
    top_positives = top_rows(
        matches, ["anchor_id"], [desc("positive_score"), "positive_id"], num_positives
    )
    with_bands = stored(
        queries.join(_compute_score_bands(top_positives.drop("rank"), percents), "id")
    )
    compacted, num_regions = compact_shards(shards, _merge_shards)
    probes = with_bands.withColumn(
        "region", explode(sequence(lit(0), lit(num_regions - 1)))
    )
    matches = visit_shards(
        compacted,
        probes,
        partial(_find_negatives, num_negatives),
        _NEGATIVES,
        block_size,
    )
    pair_keys = ["anchor_id", "positive_id"]
    order = [desc("negative_score"), "negative_id"]
    return top_rows(matches, pair_keys, order, num_negatives).select(
        *pair_keys, "rank", "negative_id", "positive_score", "negative_score"
    )
