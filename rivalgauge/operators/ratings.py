"""Star rating transformations. Each input row is a snapshot of a listing's five running totals."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    greatest,
    lit,
    try_divide,
    when,
)

from rivalgauge.functions.dates import month_start
from rivalgauge.operators.filters import having
from rivalgauge.operators.groups import detect_large_groups, latest, global_sort

STAR_COLUMNS = ("one", "two", "three", "four", "five")
LISTING = ("store", "app_id", "country_code")

# Deduplication order: latest date, then latest shard, then highest counts.
SNAPSHOT_ORDER = ("date", "table_suffix", *reversed(STAR_COLUMNS))

# Target number of snapshots per sort task. Each snapshot expands to five rows.
SNAPSHOTS_PER_TASK = 150_000


def star_label(code: Column) -> Column:
    """Map the codes `1` to `5` to the labels `One` to `Five`, and any other code to null."""
    labels = [
        when(code == str(stars), name.capitalize())
        for stars, name in enumerate(STAR_COLUMNS, 1)
    ]
    return coalesce(*labels)


def unpivot_star_counts(ratings: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot each snapshot into five `(rating, total_count)` rows in one scan, keeping nulls."""
    counts = [col(name).alias(str(stars)) for stars, name in enumerate(STAR_COLUMNS, 1)]
    return ratings.unpivot(list(id_cols), counts, "rating", "total_count")


def long_ratings(ratings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ratings in long format for dashboards: one row per snapshot and star label."""
    counts = unpivot_star_counts(ratings, ["date", *LISTING, "brand", *extra_cols])
    return counts.withColumn("rating", star_label(col("rating")))


def sorted_long_ratings(ratings: DataFrame) -> DataFrame:
    """Return `long_ratings` sorted by date, brand and rating label, nulls first.

    Each snapshot is shuffled as one row and unpivoted in the task that sorts its date and brand.
    Only skewed (date, brand) groups that are too large for one task are exploded by star level
    before the shuffle, so that they can be spread across tasks.
    """
    keys = ["date", "brand"]
    level = col("_level")
    num_snapshots = max(ratings.count(), 1)
    parallelism = ratings.sparkSession.sparkContext.defaultParallelism
    rows_per_task = min(SNAPSHOTS_PER_TASK, math.ceil(num_snapshots / parallelism))
    is_skewed, num_skewed = detect_large_groups(
        ratings, keys, num_snapshots, rows_per_task
    )
    tasks = math.ceil(
        (num_snapshots - num_skewed + num_skewed * len(STAR_COLUMNS)) / rows_per_task
    )

    def includes_level(label: Column | str) -> Column:
        return level.isNull() | (level == label)

    labels = {name: name.capitalize() for name in STAR_COLUMNS}
    levels = when(is_skewed, lit([*labels.values()]))
    counts = {
        name: when(includes_level(label), col(name)) for name, label in labels.items()
    }
    exploded = ratings.withColumn("_level", explode_outer(levels)).withColumns(counts)
    partitioned = global_sort(
        exploded, *keys, "_level", tasks=tasks, splittable=level.isNotNull()
    )
    long_df = long_ratings(partitioned, "_level").filter(includes_level(col("rating")))
    return long_df.drop("_level").sortWithinPartitions(*keys, "rating")


def month_end_snapshots(ratings: DataFrame) -> DataFrame:
    """Return each listing's latest snapshot per `month`, with null and negative counts set to 0."""
    counts = {name: greatest(name, lit(0)) for name in STAR_COLUMNS}
    valid_ratings = having(ratings, "date", "brand", *LISTING)
    monthly = valid_ratings.withColumns({**counts, "month": month_start("date")})
    return latest(monthly, ["brand", *LISTING, "month"], SNAPSHOT_ORDER)


def rating_count() -> Column:
    """Return the total number of ratings in a snapshot."""
    return sum(col(name) for name in STAR_COLUMNS)


def mean_stars() -> Column:
    """Aggregate snapshots into a count-weighted mean star rating; null if there are no ratings."""
    weighted_sum = sum(col(name) * stars for stars, name in enumerate(STAR_COLUMNS, 1))
    return try_divide(F.sum(weighted_sum), F.sum(rating_count()))
