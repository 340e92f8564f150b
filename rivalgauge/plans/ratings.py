"""App rating jobs: shard statistics, rating distribution and new ratings per month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    lag,
    least,
    substring,
    try_divide,
    when,
)

from rivalgauge.functions.dates import SHARD_FORMAT, month_start
from rivalgauge.functions.measures import sum_or_zero
from rivalgauge.operators.filters import having
from rivalgauge.operators.groups import latest
from rivalgauge.operators.ratings import (
    LISTING,
    STAR_COLUMNS,
    mean_stars,
    month_end_snapshots,
    rating_count,
)
from rivalgauge.periods import RunCalendar
from rivalgauge.settings import RUN_DATE
from rivalgauge.sources.folders import Location, resolve_output_folder
from rivalgauge.sources.shards import SUFFIX_COLUMN, write_shards, read_shards
from rivalgauge.sources.tables import Inputs, read_table


def sharded_scan(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write ratings to `shards/app_ratings` and return shard statistics for the last two years.

    A row is late-arriving if its date is earlier than the date in its shard suffix.
    """
    ratings = read_table(spark, inputs, "app_ratings")
    shard_dir = resolve_output_folder(spark, output_dir) / "shards" / "app_ratings"
    write_shards(ratings, shard_dir)
    is_late = date_format("date", SHARD_FORMAT) < substring(
        SUFFIX_COLUMN, 1, len(SHARD_FORMAT)
    )
    return (
        read_shards(shard_dir, ratings.schema, RunCalendar(run_date).trailing_window)
        .groupBy(SUFFIX_COLUMN)
        .agg(
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count_if(is_late).alias("late_rows"),
        )
    )


def rating_distribution(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the month-end mean rating and 1-2 star and 5 star shares per brand and store."""
    total_ratings = F.sum(rating_count())
    return (
        month_end_snapshots(read_table(spark, inputs, "app_ratings"))
        .groupBy("brand", "store", "month")
        .agg(
            count("*").alias("listings"),
            total_ratings.alias("ratings"),
            mean_stars().alias("stars"),
            try_divide(F.sum(col("one") + col("two")), total_ratings).alias(
                "low_share"
            ),
            try_divide(F.sum("five"), total_ratings).alias("five_share"),
        )
    )


def new_ratings_per_month(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count new ratings per brand and month from the deltas between cumulative totals.

    A negative delta is treated as a counter reset: it adds no ratings and counts as a drop.
    Snapshots with a null or negative count have no valid total and are skipped.
    """
    listing_keys = ["brand", *LISTING]
    valid_snapshots = (
        having(
            read_table(spark, inputs, "app_ratings"),
            "date",
            *listing_keys,
            *STAR_COLUMNS
        )
        .filter(least(*STAR_COLUMNS) >= 0)
        .select(*listing_keys, "date", SUFFIX_COLUMN, rating_count().alias("total"))
    )
    previous_total = lag("total").over(Window.partitionBy(listing_keys).orderBy("date"))
    delta = col("rise")
    return (
        latest(valid_snapshots, [*listing_keys, "date"], [SUFFIX_COLUMN, "total"])
        .withColumn("rise", col("total") - previous_total)
        .groupBy("brand", month_start("date").alias("month"))
        .agg(
            count("*").alias("snapshots"),
            sum_or_zero(when(delta > 0, delta)).alias("new_ratings"),
            count_if(delta < 0).alias("drops"),
        )
    )
