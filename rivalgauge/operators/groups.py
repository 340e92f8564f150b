"""Skew-resistant group operators that stay distributed when one group holds most of the rows.

A window would send each group to a single task. That is fine for a bounded time series, but not
for all the companies in a country or all the copies in a workspace.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rivalgauge.functions.measures import or_zero
from rivalgauge.session import checkpoint

_BUCKETS_PER_LARGE_GROUP = 64


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by the `order` columns. Nulls sort lowest.

    Partial aggregation means each task shuffles only one row per key. Spark uses a sort-based
    aggregate here, and prefixing the keys with a hash resolves most comparisons without reading
    the rows.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    grouped = rows.groupBy(xxhash64(*keys), *keys)
    latest_df = grouped.agg(F.max(struct(*order, *other_cols)).alias("_row"))
    return latest_df.select(*keys, "_row.*").select(rows.columns)


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `summary` that has one row per key, using null-safe key equality.

    Packing the join keys into a struct forces a separate shuffle of the summary. Without it,
    adaptive query execution cannot split a skewed key in a join that directly follows the
    summary's aggregation.
    """
    join_key = struct(*keys).alias("_keys")
    return (
        rows.select("*", join_key)
        .join(summary.select("*", join_key).drop(*keys), "_keys", how)
        .drop("_keys")
    )


def group_totals(
    rows: DataFrame, groups: Sequence[str], measure: str, output_col: str
) -> DataFrame:
    """Sum `measure` per group as `output_col`. The sum is null if a group has only nulls."""
    return rows.groupBy(*groups).agg(F.sum(measure).alias(output_col))


def with_total(
    rows: DataFrame, groups: Sequence[str], measure: str, output_col: str
) -> DataFrame:
    """Add the sum of `measure` over each row's group as `output_col`."""
    return join_summary(rows, group_totals(rows, groups, measure, output_col), groups)


def with_rank(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    output_col: str = "rank",
    total_of: str | None = None,
) -> DataFrame:
    """Add a 1-based rank within each group by `order`, which must not produce ties.

    Rows are range-partitioned and sorted, so a large group spans many tasks. A row's rank is its
    position among its group's rows in the partition plus the group's row count in preceding
    partitions. Range boundaries are sampled, so a checkpoint ensures that both passes see the
    same partitions.

    If `total_of` is set, that column's sum over the group is added as `total` at no extra cost.
    """
    partitioned_df = checkpoint(
        rows.repartitionByRange(*groups, *order)
        .sortWithinPartitions(*groups, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*groups)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_aggs = [count("*").alias("_rows"), F.min("_place").alias("_first")]
    window_exprs = [
        (or_zero(F.sum("_rows").over(preceding_window)) - col("_first")).alias("_shift")
    ]
    if total_of is not None:
        partition_aggs.append(F.sum(total_of).alias("_sum"))
        window_exprs.append(F.sum("_sum").over(group_window).alias("total"))
    keys = [*groups, "_slice"]
    offsets_df = (
        partitioned_df.groupBy(keys).agg(*partition_aggs).select(*keys, *window_exprs)
    )
    return (
        join_summary(partitioned_df, offsets_df, keys)
        .withColumn(output_col, (col("_place") + col("_shift") + 1).cast("int"))
        .drop("_slice", "_place", "_shift")
    )


def top_rows(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group with their `rank`.

    Spark applies a small limit in every task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn("rank", row_number).filter(col("rank") <= limit)


def detect_large_groups(
    rows: DataFrame, groups: Sequence[str], row_count: int, size: int
) -> tuple[Column, int]:
    """Return a predicate matching every group of more than `size` rows, and the matching row count.

    Rows are counted per hash bucket, which keeps the shuffle small and collects at most one bucket
    per `size` rows. A small group that shares a bucket with a large one also matches.
    """
    bucket = pmod(
        xxhash64(*groups), lit((row_count // size + 1) * _BUCKETS_PER_LARGE_GROUP)
    )
    bucket_counts_df = rows.groupBy(bucket.alias("bucket")).count()
    large_buckets = dict(bucket_counts_df.filter(col("count") > size).collect())
    return bucket.isin([*large_buckets]), sum(large_buckets.values())


def per_group(
    rows: DataFrame,
    groups: Sequence[str],
    step: Callable[[DataFrame], DataFrame],
    size: int,
) -> DataFrame:
    """Apply a `step` that processes each group independently, with about `size` rows per task.

    Rows are repartitioned by group first, so the step's aggregates and windows need no further
    shuffle. Groups of more than `size` rows are processed separately and stay distributed.
    """
    row_count = rows.count()
    is_large, large_row_count = detect_large_groups(rows, groups, row_count, size)
    num_partitions = max(
        (row_count - large_row_count) // size,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    small_groups_df = step(rows.filter(~is_large).repartition(num_partitions, *groups))
    return (
        small_groups_df.union(step(rows.filter(is_large)))
        if large_row_count
        else small_groups_df
    )


def global_sort(
    rows: DataFrame,
    *order: Column | str,
    tasks: int | None = None,
    splittable: Column | bool = True,
) -> DataFrame:
    """Sort all rows, breaking ties by source partition ID so that a skewed sort key can be split.

    Tied rows that are not `splittable` stay in one partition. If `tasks` is None, Spark chooses
    the number of partitions.
    """
    tagged_df = rows.withColumn("_task", when(lit(splittable), spark_partition_id()))
    sort_keys = *order, "_task"
    if tasks is None:
        return tagged_df.orderBy(*sort_keys).drop("_task")
    return (
        tagged_df.repartitionByRange(tasks, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("_task")
    )
