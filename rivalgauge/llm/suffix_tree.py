"""Score texts with a word-level probabilistic suffix tree.

Based on Ron, Singer and Tishby, "The Power of Amnesia" (1996). A state is a context of up to
`depth` words. It is retained if its next-word distribution diverges from that of its shorter
suffix, and each word is predicted from the longest retained suffix of the preceding words.

The root is the add-one smoothed unigram distribution. Every higher-order n-gram that occurs at
least `min_count` times is kept for the divergence test, regardless of input size, so the tree is
stored in tables. A text's score is the sum of the weights of the model's n-grams that occur in it.
Weights of n-grams that account for at least `min_share` of the training tokens (at most
`1 / min_share` per order) are broadcast. For the rest, a pass over the texts sends packed lookup
requests to key-range buckets, and each bucket returns one partial sum per text.

All counts cover the full training set. Words and n-grams (`runs` in parameter and column names)
are compared by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from rivalgauge.functions.measures import sum_or_zero
from rivalgauge.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_start_mask,
    weighted_chunks,
)
from rivalgauge.llm.texts import SLICE_BYTES, split_ascii_words
from rivalgauge.operators.groups import join_summary
from rivalgauge.session import default_settings
from rivalgauge.sources.folders import Folder, scratch_folder, stored

DEPTH = 3
MIN_SHARE = 1e-6
MIN_COUNT = 3
DISCOUNT = 0.75
MIN_DIVERGENCE = 2.0

# Hashes of the begin and end markers. Only the end marker is a token; the begin marker is context.
_BEGIN = np.iinfo(np.int64).min
_END = np.iinfo(np.int64).min + 1

_MIN_BUCKETS = 512
_BUCKET_TOKENS = 1 << 20
_SIEVE_CELLS = 1 << 20
# Tokens are filtered in chunks that fit in the CPU cache.
_PART_TOKENS = 1 << 15
# Number of scoring passes. Only one pass's lookup requests are on disk at a time.
_TURNS = 2
# Minimum share of the training tokens for an n-gram to count as common. At any input size this
# leaves at most 100,000 per order to broadcast, and no other is frequent enough to be a hot key.
_COMMON_SHARE = 1e-5

_PACKED = {"context": "i8", "suffix": "i8", "count": "i4"}
# Weights each n-gram occurrence adds to its text, then the per-n-gram and per-text record layouts.
_WEIGHTS = ("n_known", "log_counts", "gain", "depth")
_WEIGHED = np.dtype([("key", "i8"), *zip(_WEIGHTS, ("u1", "f8", "f8", "u1"))])
_SUMS = np.dtype([("text", "u2"), *zip(_WEIGHTS, ("u4", "f8", "f8", "u4"))])
_REQUESTS = "bucket bigint, slice bigint, keys binary, texts binary, sums binary"

# Every step is materialized, so its shuffle files need not wait for garbage collection.
# Use a shuffled hash join to skip the sort when AQE finds that each partition of one side is small.
_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
# Unique hashes gain nothing from dictionary encoding, and one row may hold a whole slice of texts.
_PARQUET = {
    "compression": "snappy",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}


def _build_bloom_filter(runs: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of the keys. With no false negatives, size affects only speed."""
    size = min(1 << (runs.count() // 4).bit_length(), _SIEVE_CELLS)
    bits = F.expr("shiftleft(1L, int(key >> 58)) | shiftleft(1L, int(key >> 52))")
    by_cell = runs.groupBy(pmod("key", lit(size)).cast("int").alias("cell"))
    populated = by_cell.agg(bit_or(bits).alias("bits")).toArrow()
    cells = np.zeros(size, "i8")
    cells[populated["cell"].to_numpy()] = populated["bits"].to_numpy()
    return runs.sparkSession.sparkContext.broadcast(cells)


def _might_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = 1 << (keys >> 58 & 63) | 1 << (keys >> 52 & 63)
    return cells[keys & len(cells) - 1] & bits == bits


def _hash_ngrams(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hash each n-gram by combining the hashes of its first and last n - 1 words."""
    mixed = context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + suffix.view(
        np.uint64
    )
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed.view(np.int64)


def _candidate_ngrams(
    words: np.ndarray, bloom_filters: Sequence[Broadcast]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and keys of Bloom filter matches for each order, unigrams first."""
    positions, keys = np.arange(len(words)), words
    for level, bloom_filter in enumerate(bloom_filters):
        if level:
            positions, context, suffix = _extend_ngrams(words, positions, keys)
            keys = _hash_ngrams(context, suffix)
        matches = np.flatnonzero(_might_contain(bloom_filter.value, keys))
        positions = positions[matches]
        keys = keys[matches]
        yield positions, keys


def _extend_ngrams(
    words: np.ndarray, positions: np.ndarray, keys: np.ndarray
) -> Sequence[np.ndarray]:
    """Extend the n-grams ending at `positions` by one word; return ends, contexts and suffixes.

    An n-gram can be in the model only if both its context and suffix are, so others are skipped.
    """
    adjacent = np.flatnonzero(
        (np.diff(positions) == 1) & (words[positions[1:]] != _BEGIN)
    )
    return positions[adjacent + 1], keys[adjacent], keys[adjacent + 1]


def _encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_ascii_words(batch["text"])
    held_out = batch["held_out"].to_numpy(zero_copy_only=False)
    keys = np.append(words.hashes().view(np.int64), [_BEGIN, _END])
    markers = len(keys) - np.tile([2, 1], len(batch))
    n_tokens = np.diff(words.offsets) + 1
    tokens = np.insert(words.indices, np.repeat(words.offsets, 2)[1:-1], markers)
    counts = np.bincount(
        tokens[np.repeat(~held_out, n_tokens + 1)], minlength=len(keys)
    )
    columns = {"id": batch["id"], "held_out": held_out, "n_tokens": n_tokens}
    lists = {
        name: to_list_array(values, [0, len(values)])
        for name, values in columns.items()
    }
    # Split the indices into byte planes so that the repetitive high bytes compress well.
    planes = tokens.view("u1").reshape(-1, 4).T
    arrays = {"keys": keys, "counts": counts.astype("i4"), "tokens": planes}
    return pa.record_batch(
        lists | {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _encode_texts(df: DataFrame) -> DataFrame:
    """Dictionary-encode the texts into one row per `slice` of fewer than 2^16 texts.

    Each row holds the `id`, `held_out` and `n_tokens` of its texts, the `keys` and training
    `counts` of its distinct words, and its `tokens` as indices into those.
    """
    id_ddl = StructType().add("id", ArrayType(df.schema["id"].dataType)).toDDL()
    per_text_ddl = f"{id_ddl}, held_out array<boolean>, n_tokens array<bigint>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy() + (SLICE_BYTES >> 15)
            yield from (
                _encode_batch(batch[chunk])
                for chunk in weighted_chunks(sizes, SLICE_BYTES)
            )

    slices = df.mapInArrow(
        encode, f"{per_text_ddl}, keys binary, counts binary, tokens binary"
    )
    pass_id = spark_partition_id() % _TURNS
    return slices.withColumns({"slice": monotonically_increasing_id(), "turn": pass_id})


def _iter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def _iter_text_chunks(
    encoded: pa.RecordBatch,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the text range, word keys (including markers) and offsets of each chunk of a slice."""
    keys = from_binary_array(encoded["keys"], "i8")[0]
    planes = from_binary_array(encoded["tokens"])[0]
    tokens = np.column_stack(planes.reshape(4, -1)).view("i4").ravel()
    offsets = lengths_to_offsets(encoded["n_tokens"].flatten().to_numpy() + 1)
    for chunk in weighted_chunks(np.diff(offsets), _PART_TOKENS):
        bounds = offsets[chunk.start : chunk.stop + 1]
        yield chunk, keys.take(tokens[bounds[0] : bounds[-1]]), bounds - bounds[0]


def _unpack_column(
    column: pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    return from_binary_array(column.combine_chunks(), dtype)


def _sum_counts(
    context: np.ndarray, suffix: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the distinct n-grams with their summed counts, sorted by key."""
    keys = _hash_ngrams(context, suffix)
    order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    first = order[starts]
    counts = np.add.reduceat(counts[order], starts)
    return {
        "key": keys[first],
        "context": context[first],
        "suffix": suffix[first],
        "count": counts,
    }


def _partial_sum_counts(
    context: np.ndarray, suffix: np.ndarray, counts: np.ndarray | None = None
) -> dict[str, np.ndarray]:
    """Pre-aggregate like `_sum_counts`, but possibly with several partial sums per n-gram.

    `counts` defaults to 1 per occurrence. Only the high bits of the keys are sorted, with each
    position packed into the low bits, which is much faster.
    """
    mask = (1 << len(context).bit_length()) - 1
    order = (
        np.sort(_hash_ngrams(context, suffix) & ~mask | np.arange(len(context))) & mask
    )
    context, suffix = np.column_stack([context, suffix]).take(order, axis=0).T
    keys = _hash_ngrams(context, suffix)
    starts = np.flatnonzero(run_start_mask(keys))
    sums = (
        np.diff(starts, append=len(keys))
        if counts is None
        else np.add.reduceat(counts[order], starts)
    )
    return {
        "key": keys[starts],
        "context": context[starts],
        "suffix": suffix[starts],
        "count": sums,
    }


def _count_ngrams(
    slices: DataFrame,
    extract_ngrams: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    tokens: int,
) -> GroupedData:
    """Pre-aggregate the output of `extract_ngrams` per slice and group it by key-range bucket.

    Most n-grams occur once, so a slice's counts are packed into one row per bucket for the shuffle.
    """
    buckets = max(tokens // _BUCKET_TOKENS, _MIN_BUCKETS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_slices(batches):
            ngrams = _partial_sum_counts(*extract_ngrams(batch))
            bucket = (ngrams["key"] >> 32) * buckets >> 32
            starts = np.flatnonzero(run_start_mask(bucket))
            offsets = np.append(starts, len(bucket))
            arrays = {
                name: ngrams[name].astype(dtype, copy=False)
                for name, dtype in _PACKED.items()
            }
            blocks = {
                name: to_binary_array(values, offsets)
                for name, values in arrays.items()
            }
            yield pa.record_batch({"bucket": bucket[starts], **blocks})

    schema = "bucket bigint, context binary, suffix binary, count binary"
    return slices.mapInArrow(count, schema).groupBy("bucket")


def _filter_by_min_count(partial_counts: GroupedData, min_count: int) -> DataFrame:
    def merge_counts(blocks: pa.Table) -> pa.Table:
        ngrams = _sum_counts(
            *(_unpack_column(blocks[name], dtype)[0] for name, dtype in _PACKED.items())
        )
        return pa.table(ngrams).filter(pa.array(ngrams["count"] >= min_count))

    return partial_counts.applyInArrow(
        merge_counts, "key bigint, context bigint, suffix bigint, count bigint"
    )


def _build_vocabulary(encoded: DataFrame, tokens: int) -> DataFrame:
    """Return each word's `key` and `count`, counting it as an n-gram with itself as the context."""

    def extract_words(batch: pa.RecordBatch) -> Sequence[np.ndarray]:
        keys = from_binary_array(batch["keys"], "i8")[0]
        counts = from_binary_array(batch["counts"], "i4")[0]
        return (
            keys[counts > 0],
            np.zeros(np.count_nonzero(counts), "i8"),
            counts[counts > 0],
        )

    partial_counts = _count_ngrams(
        encoded.select("keys", "counts"), extract_words, tokens
    )
    return (
        _filter_by_min_count(partial_counts, 1)
        .select("context", "count")
        .toDF("key", "count")
    )


def _next_frequent_ngrams(
    encoded: DataFrame, bloom_filters: Sequence[Broadcast], min_count: int, tokens: int
) -> DataFrame:
    """Return the n-grams of the next order that occur at least `min_count` times."""

    def iter_training_ngrams(batch: pa.RecordBatch) -> Iterator[Sequence[np.ndarray]]:
        is_training = ~batch["held_out"].flatten().to_numpy(zero_copy_only=False)
        for chunk, words, offsets in _iter_text_chunks(batch):
            words = words[np.repeat(is_training[chunk], np.diff(offsets))]
            *_, highest_order = _candidate_ngrams(words, bloom_filters)
            yield _extend_ngrams(words, *highest_order)[1:]

    def extract_ngrams(batch: pa.RecordBatch) -> Sequence[np.ndarray]:
        return list(map(np.concatenate, zip(*iter_training_ngrams(batch))))

    slices = encoded.select("held_out", "n_tokens", "keys", "tokens")
    return _filter_by_min_count(
        _count_ngrams(slices, extract_ngrams, tokens), min_count
    )


def _materialize(folder: Folder, df: DataFrame) -> DataFrame:
    with default_settings(df.sparkSession, _SETTINGS):
        df.write.options(**_PARQUET).parquet(folder.path)
    return folder.read_table(df.schema)


def _join_lower_order(
    runs: DataFrame, lower_order: DataFrame, min_common_count: int, **aliases: str
) -> tuple[DataFrame, DataFrame]:
    """Join the `lower_order` n-grams on `key`, renaming their columns according to `aliases`.

    Returns the rows that match a common n-gram (broadcast to avoid a shuffle), then the rest.
    """
    is_common = col("count") >= min_common_count
    join_key = aliases["key"]
    columns = [col(old).alias(new) for old, new in aliases.items()]
    common = broadcast(lower_order.where(is_common).select(columns))
    rare = lower_order.where(~is_common).select(columns)
    return runs.join(common, join_key), runs.join(common, join_key, "left_anti").join(
        rare, join_key
    )


def _aggregate_frequent_contexts(runs: DataFrame, **figures: Column) -> DataFrame:
    """Add per-context aggregates with a broadcast join, for few contexts with many n-grams each."""
    summary = runs.groupBy("context").agg(
        *(expr.alias(name) for name, expr in figures.items())
    )
    return runs.join(broadcast(summary), "context")


def _aggregate_rare_contexts(runs: DataFrame, **figures: Column) -> DataFrame:
    """Add per-context aggregates with a window, for many contexts with few n-grams each."""
    window = Window.partitionBy("context")
    return runs.withColumns({name: expr.over(window) for name, expr in figures.items()})


def _with_smoothed_probability(
    runs: DataFrame, agg_by_context: Callable[..., DataFrame]
) -> DataFrame:
    """Add the `probability` of each n-gram's last word, interpolated with its suffix's.

    Absolute discounting moves `DISCOUNT` of each count to the suffix's distribution (`inherited`).
    The context occurs `total` times and has `listed` continuations in the model.
    """
    smoothed = col("count") - DISCOUNT + DISCOUNT * col("listed") * col("inherited")
    with_counts = agg_by_context(runs, listed=F.count("*"))
    return with_counts.withColumn("probability", smoothed / col("total"))


def _with_backoff_and_divergence_test(
    runs: DataFrame, agg_by_context: Callable[..., DataFrame], min_divergence: float
) -> DataFrame:
    """Add each context's `backoff` weight and whether it `passes` the divergence test.

    Words without an n-gram in the model share the remaining probability mass in proportion to the
    suffix's distribution. A context passes if its count times its KL divergence from its suffix is
    at least `min_divergence` nats per continuation. `is_first` marks one representative n-gram per
    context.
    """
    prob = col("probability")
    inherited = col("inherited")
    epsilon = lit(math.ulp(1))
    terms = {
        "own_sum": prob,
        "inherited_sum": inherited,
        "nats": prob * log(prob / inherited),
    }
    # Fixed-point sums are exact, so the tree does not depend on row order.
    sums = {
        name: F.sum((term * 2.0**57).cast("bigint")) for name, term in terms.items()
    }
    prob_sum, inherited_sum, nats = (col(name) / 2.0**57 for name in sums)
    residual = greatest(1 - prob_sum, epsilon)
    backoff = residual / greatest(1 - inherited_sum, epsilon)
    passes = col("total") * (nats + residual * log(backoff)) >= min_divergence * col(
        "listed"
    )
    is_first = col("key") == col("first_key")
    with_sums = agg_by_context(runs, first_key=F.min("key"), **sums)
    return with_sums.withColumns(
        {"backoff": backoff, "passes": passes, "is_first": is_first}
    )


def _level(
    runs: DataFrame,
    lower_order: DataFrame,
    min_common_count: int,
    min_divergence: float,
    scratch: Folder,
) -> DataFrame:
    """Smooth the n-grams of one order and test for divergence. `parent` is the context's suffix."""
    suffix_aliases = {"key": "suffix", "probability": "inherited", "context": "parent"}
    common, rare = _join_lower_order(
        runs, lower_order, min_common_count, **suffix_aliases
    )
    runs = _materialize(scratch / "inheriting", common.unionByName(rare).drop("suffix"))
    common, rare = _join_lower_order(
        runs, lower_order, min_common_count, key="context", count="total"
    )
    common = _with_backoff_and_divergence_test(
        _with_smoothed_probability(common, _aggregate_frequent_contexts),
        _aggregate_frequent_contexts,
        min_divergence,
    )
    rare = _with_backoff_and_divergence_test(
        _with_smoothed_probability(rare, _aggregate_rare_contexts),
        _aggregate_rare_contexts,
        min_divergence,
    )
    gain = log10(col("probability") / col("inherited") / col("backoff")).alias("gain")
    context_columns = "context", "parent", "total", "backoff", "passes", "is_first"
    return common.unionByName(rare).select(
        "key", "count", "probability", gain, *context_columns
    )


def _build_levels(
    encoded: DataFrame,
    vocabulary: DataFrame,
    smoothed_total: int,
    depth: int,
    min_count: int,
    min_common_count: int,
    min_divergence: float,
    tree_folder: Folder,
) -> tuple[list[DataFrame], list[Broadcast]]:
    """Build a `_level` per order from bigrams up, and a Bloom filter per order from unigrams up."""
    root = {
        "context": lit(None).cast("bigint"),
        "probability": (col("count") + 1) / smoothed_total,
    }
    levels = [vocabulary.where(col("count") >= min_count).withColumns(root)]
    bloom_filters = [_build_bloom_filter(levels[0])]
    while len(levels) <= depth and bloom_filters[-1].value.any():
        with scratch_folder(tree_folder.spark) as scratch:
            ngrams = _materialize(
                scratch / "runs",
                _next_frequent_ngrams(
                    encoded, bloom_filters, min_count, smoothed_total
                ),
            )
            level = _level(
                ngrams, levels[-1], min_common_count, min_divergence, scratch
            )
            levels.append(_materialize(tree_folder / f"level-{len(levels)}", level))
            bloom_filters.append(_build_bloom_filter(ngrams))
    return levels[1:], bloom_filters


def _compute_weights(
    vocabulary: DataFrame, levels: list[DataFrame], scratch: Folder
) -> DataFrame:
    """Return the `key`, `count` and weights of each word and n-gram, plus a row for each state.

    A context is retained if it, or a longer context ending in it, passes the divergence test. Each
    of its occurrences then adds its log backoff weight, and an n-gram that continues it adds the
    remaining difference to its own log probability. Summed over all orders, a word's gains equal
    the log10 ratio of its probability under the tree to that under the root.
    """
    word_weights = {"n_known": lit(1), "log_counts": log10(col("count") + 1)}
    word_weights |= {"gain": lit(0.0), "depth": lit(0)}
    parts = [vocabulary.where(col("key") != _BEGIN).withColumns(word_weights)]
    parents = vocabulary.select(col("key").alias("context")).limit(0)
    for order, ngrams in reversed(list(enumerate(levels, 2))):
        failing = ngrams.where(~col("passes")).drop("probability")
        required = join_summary(failing, parents.distinct(), ["context"], "left_semi")
        required = _materialize(scratch / f"needed-{order - 1}", required)
        retained = ngrams.where("passes").drop("probability").unionByName(required)
        states = retained.where("is_first")
        parents = states.select(col("parent").alias("context"))
        state_weights = states.select("context", "total", log10("backoff"), lit(1))
        parts.append(state_weights.toDF("key", "count", "gain", "depth"))
        parts.append(retained.select("key", "count", "gain"))
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts
    )
    return combined.fillna(0)


def _assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys & 0x7FFFFFFF) * buckets >> 31).astype(np.min_scalar_type(buckets))


def _pack_by_bucket(
    bucket: np.ndarray, *columns: np.ndarray
) -> Sequence[np.ndarray | pa.Array]:
    """Return the non-empty buckets and each column's values packed per bucket, in input order."""
    order = np.argsort(bucket, kind="stable")
    offsets = np.append(np.flatnonzero(run_start_mask(bucket[order])), len(order))
    bucket_ids = bucket[order[offsets[:-1]]].astype("i8")
    return bucket_ids, *(
        to_binary_array(column.take(order), offsets) for column in columns
    )


def _pack_weights(
    weights: DataFrame, buckets: int, min_frequent_count: int
) -> DataFrame:
    """Pack n-gram weights into `runs` blocks by `bucket`. Frequent ones get an extra, last bucket."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams = np.rec.fromarrays(
                [batch[name].to_numpy() for name in _WEIGHED.names], _WEIGHED
            )
            bucket = _assign_buckets(ngrams["key"], buckets)
            bucket[batch["count"].to_numpy() >= min_frequent_count] = buckets
            yield pa.record_batch(
                list(_pack_by_bucket(bucket, ngrams)), ["bucket", "runs"]
            )

    return weights.mapInArrow(pack, "bucket bigint, runs binary")


def _sum_weights_by_key(blocks: pa.Table) -> dict[str, np.ndarray]:
    """Unpack the `runs` blocks and sum the weights for each distinct key."""
    ngrams, _ = _unpack_column(blocks["runs"], _WEIGHED)
    codes, keys = pd.factorize(ngrams["key"])
    sums = {
        name: np.bincount(codes, ngrams[name]).astype(_WEIGHED[name])
        for name in _WEIGHTS
    }
    return {"key": keys, **sums}


def _sum_matched_weights(
    weights: Mapping[str, np.ndarray],
    weight_idx: np.ndarray,
    text_idx: np.ndarray,
    text_ids: np.ndarray,
) -> np.ndarray:
    """Return the `_SUMS` for each of `text_ids`. A negative `weight_idx` marks a lookup miss."""
    sums = np.zeros(len(text_ids), _SUMS)
    hits = np.flatnonzero(weight_idx >= 0)
    sums["text"], weight_idx, text_idx = text_ids, weight_idx[hits], text_idx[hits]
    for name in _WEIGHTS:
        sums[name] = np.bincount(text_idx, weights[name][weight_idx], len(text_ids))
    return sums


def _find_occurrences(
    words: np.ndarray, offsets: np.ndarray, bloom_filters: Sequence[Broadcast]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and key of every word and candidate n-gram, in text order."""
    key_matrix = np.full((len(words), len(bloom_filters)), _BEGIN)
    key_matrix[:, 0] = words
    for level, (positions, keys) in islice(
        enumerate(_candidate_ngrams(words, bloom_filters)), 1, None
    ):
        key_matrix[positions, level] = keys
    is_candidate = key_matrix != _BEGIN
    is_candidate[:, 0] = True
    flat_idx = np.flatnonzero(is_candidate)
    return offsets_to_run_ids(
        np.searchsorted(flat_idx, offsets * len(bloom_filters))
    ), key_matrix.take(flat_idx)


def _build_lookup_requests(
    encoded: DataFrame,
    frequent_weights: Broadcast,
    bloom_filters: Sequence[Broadcast],
    buckets: int,
) -> DataFrame:
    """Emit each slice's `sums` over frequent n-grams, and its rare `keys` and `texts` by bucket."""
    schema = to_arrow_schema(StructType.fromDDL(_REQUESTS))

    def lookup_frequent(
        batch: pa.RecordBatch, index: pd.Index
    ) -> Iterator[Sequence[np.ndarray]]:
        for chunk, words, offsets in _iter_text_chunks(batch):
            text_idx, keys = _find_occurrences(words, offsets, bloom_filters)
            weight_idx = index.get_indexer(keys)
            text_ids = np.arange(chunk.start, chunk.stop, dtype="u2")
            misses = np.flatnonzero(weight_idx < 0)
            yield _sum_matched_weights(
                frequent_weights.value, weight_idx, text_idx, text_ids
            ), keys[misses], text_ids[text_idx[misses]]

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(frequent_weights.value["key"])
        for batch in _iter_slices(batches):
            sums, keys, text_ids = map(
                np.concatenate, zip(*lookup_frequent(batch, index))
            )
            slice_id = batch["slice"][0].as_py()
            sums_row = {
                "bucket": hash((slice_id,)) % buckets,
                "slice": slice_id,
                "sums": sums.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([sums_row], schema)

            bucket_ids, *packed = _pack_by_bucket(
                _assign_buckets(keys, buckets), keys, text_ids
            )
            slice_ids = np.full(len(bucket_ids), slice_id)
            null_sums = pa.nulls(len(bucket_ids), pa.binary())
            yield pa.record_batch([bucket_ids, slice_ids, *packed, null_sums], schema)

    return encoded.select("slice", "n_tokens", "keys", "tokens").mapInArrow(
        build_requests, _REQUESTS
    )


def _lookup_rare_weights(requests: pa.Table, rare: pa.Table) -> pa.Table:
    """Compute one bucket's partial `sums` for each slice, passing precomputed sums through."""
    lookups = requests.filter(requests["keys"].is_valid())
    weights = _sum_weights_by_key(rare)
    (keys, offsets), (text_ids, _) = _unpack_column(
        lookups["keys"], "i8"
    ), _unpack_column(lookups["texts"], "u2")
    is_start = run_start_mask(text_ids)
    is_start[offsets[:-1]] = True
    weight_idx = pd.Index(weights["key"]).get_indexer(keys)
    starts = np.flatnonzero(is_start)
    sums = _sum_matched_weights(
        weights, weight_idx, np.cumsum(is_start) - 1, text_ids[starts]
    )
    responses = lookups.select(["bucket", "slice"])
    responses = responses.append_column(
        "sums", to_binary_array(sums, np.searchsorted(starts, offsets))
    )
    passthrough = requests.select(["slice", "sums"]).drop_null()
    passthrough = passthrough.add_column(0, "bucket", [np.full(len(passthrough), -1)])
    return pa.concat_tables([passthrough, responses])


def _merge_partial_sums(answers: pa.Table) -> pa.Table:
    """Merge one slice's partial sums by text, in a fixed order so identical texts get equal sums."""
    sums, _ = _unpack_column(answers.sort_by("bucket")["sums"], _SUMS)
    totals = {name: [np.bincount(sums["text"], sums[name])] for name in _WEIGHTS}
    return pa.table({"slice": answers["slice"][:1], **totals})


def _sum_weights_by_text(
    encoded: DataFrame,
    weights: DataFrame,
    bloom_filters: Sequence[Broadcast],
    buckets: int,
    scratch: Folder,
) -> DataFrame:
    """Return one row per text with the summed weights of all its n-grams."""
    sc = encoded.sparkSession.sparkContext
    is_rare = col("bucket") < buckets
    frequent_weights = sc.broadcast(
        _sum_weights_by_key(weights.where(~is_rare).toArrow())
    )
    totals_schema = "slice bigint, " + ", ".join(
        f"{name} array<double>" for name in _WEIGHTS
    )

    def run_pass(pass_id: int) -> DataFrame:
        slices = encoded.where(col("turn") == pass_id)
        return _materialize(
            scratch / f"sums-{pass_id}",
            _build_lookup_requests(slices, frequent_weights, bloom_filters, buckets)
            .groupBy("bucket")
            .cogroup(weights.where(is_rare).groupBy("bucket"))
            .applyInArrow(
                _lookup_rare_weights, "bucket bigint, slice bigint, sums binary"
            )
            .groupBy("slice")
            .applyInArrow(_merge_partial_sums, totals_schema),
        )

    with_sums = encoded.join(
        reduce(DataFrame.union, map(run_pass, range(_TURNS))), "slice"
    )
    return with_sums.select(inline(arrays_zip("id", "held_out", "n_tokens", *_WEIGHTS)))


def score_texts(
    docs: DataFrame,
    held_out: Column,
    depth: int = DEPTH,
    min_share: float = MIN_SHARE,
    min_count: int = MIN_COUNT,
    min_divergence: float = MIN_DIVERGENCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train a suffix tree on the rows that are not `held_out`, and score every text in full.

    Tokens are the words split on ASCII whitespace, with A-Z lowercased, followed by an end marker.
    Returns each row's id, `held_out`, `n_tokens`, `n_known` (seen in training), `train_tokens`,
    the log10 probability of its text under the root (`base_score`) and under the tree (`score`),
    and the `mean_depth` of the states used. `min_share` affects only performance, not results.

    A null or empty text has only the end marker, and a null `held_out` is treated as false. Every
    row is counted and scored, including duplicates and rows with a null id, and identical texts
    get identical scores. Without training data, all scores are 0. Other columns are ignored, and
    empty input produces empty output.
    """
    texts = docs.select(
        col(id_column).alias("id"),
        coalesce(held_out, lit(False)).alias("held_out"),
        coalesce(text_column, lit("")).alias("text"),
    )
    with scratch_folder(docs.sparkSession) as scratch:
        encoded = _materialize(scratch / "encoded", _encode_texts(texts))
        total_tokens = (
            encoded.select(explode("n_tokens")).agg(sum_or_zero("col")).first()[0]
        )
        vocabulary = _materialize(
            scratch / "vocabulary", _build_vocabulary(encoded, total_tokens)
        )
        token_counts = vocabulary.where(col("key") != _BEGIN)
        train_tokens, vocab_size = token_counts.agg(
            sum_or_zero("count"), F.count("*")
        ).first()
        smoothed_total = train_tokens + vocab_size + 1

        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        buckets = max(total_tokens // (_TURNS * _BUCKET_TOKENS), parallelism)
        min_common_count = math.ceil(max(min_share, _COMMON_SHARE) * train_tokens)
        with scratch_folder(docs.sparkSession) as tree_folder:
            levels, bloom_filters = _build_levels(
                encoded,
                vocabulary,
                smoothed_total,
                depth,
                min_count,
                min_common_count,
                min_divergence,
                tree_folder,
            )
            weights = _compute_weights(vocabulary, levels, tree_folder)
            weights = _pack_weights(
                weights, buckets, max(min_count, math.ceil(min_share * train_tokens))
            )
            weights = _materialize(scratch / "weights", weights)

        sums = _sum_weights_by_text(encoded, weights, bloom_filters, buckets, scratch)
        base_score = col("log_counts") - col("n_tokens") * math.log10(smoothed_total)
        scores = sums.select(
            col("id").alias(id_column),
            "held_out",
            "n_tokens",
            col("n_known").cast("bigint"),
            lit(train_tokens).cast("bigint").alias("train_tokens"),
            base_score.alias("base_score"),
            (base_score + col("gain")).alias("score"),
            (col("depth") / col("n_tokens")).alias("mean_depth"),
        )
        return stored(scores)
