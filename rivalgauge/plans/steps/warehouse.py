"""Steps that transform warehouse traffic and ratings data into exports and extracts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, lit

from rivalgauge.functions import dates
from rivalgauge.operators.extracts import cast_to_extract_types, without_nan
from rivalgauge.operators.filters import (
    having,
    filter_by_window,
    filter_tracked_companies,
    filter_by_company_types,
    filter_since,
)
from rivalgauge.operators.groups import group_totals
from rivalgauge.operators.ratings import (
    LISTING,
    STAR_COLUMNS,
    long_ratings,
    unpivot_star_counts,
    star_label,
)
from rivalgauge.operators.series import monthly_sums
from rivalgauge.periods import RunCalendar
from rivalgauge.plans.exports import ordered_ratings
from rivalgauge.settings import LINE_CHART_START, ONLINE_TRAVEL, RUN_DATE
from rivalgauge.sources.shards import SUFFIX_COLUMN
from rivalgauge.sources.tables import Inputs, read_table, read_table_all_columns


def filter_since_month(
    spark: SparkSession, inputs: Inputs, start_month: date = LINE_CHART_START
) -> DataFrame:
    """Return the traffic rows from `start_month` onward for the line chart."""
    return filter_since(
        read_table_all_columns(spark, inputs, "traffic_data"), start_month
    )


def trailing_window(
    spark: SparkSession, inputs: Inputs, run_date: date = RUN_DATE
) -> DataFrame:
    """Filter traffic to the two-year window ending on the first day of the report month."""
    traffic = read_table_all_columns(spark, inputs, "traffic_data")
    return filter_by_window(traffic, RunCalendar(run_date).trailing_window)


def filter_by_segment(
    spark: SparkSession, inputs: Inputs, company_types: Sequence[str] = ONLINE_TRAVEL
) -> DataFrame:
    """Return the full traffic history for tracked companies of the given types."""
    traffic = filter_by_company_types(
        read_table_all_columns(spark, inputs, "traffic_data"), company_types
    )
    return filter_tracked_companies(
        traffic, read_table(spark, inputs, "company_domains")
    )


def monthly_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Sum visits by company and calendar month across all domains and countries."""
    traffic = having(read_table(spark, inputs, "traffic_data"), "company", "month")
    return monthly_sums(traffic, ["company"], "visits")


def normalize_types(
    spark: SparkSession, inputs: Inputs, table: str = "traffic_data"
) -> DataFrame:
    """Cast a table's columns to the five types that extracts support, preserving NaN values."""
    return cast_to_extract_types(read_table_all_columns(spark, inputs, table))


def nan_to_null(
    spark: SparkSession, inputs: Inputs, table: str = "traffic_data"
) -> DataFrame:
    """Replace NaN with null so it does not propagate into averages, preserving column types."""
    return without_nan(read_table_all_columns(spark, inputs, table))


def project_columns(spark: SparkSession, inputs: Inputs, stars: int = 1) -> DataFrame:
    """Select one star level's count and code per snapshot, without reading the other counts."""
    count = col(STAR_COLUMNS[stars - 1]).alias("total_count")
    ratings = read_table(spark, inputs, "app_ratings")
    return ratings.select(
        "date", *LISTING, "brand", count, lit(str(stars)).alias("rating")
    )


def unpivot_ratings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Unpivot ratings from all shards to one row per star level, keeping the shard suffix."""
    return long_ratings(read_table(spark, inputs, "app_ratings"), SUFFIX_COLUMN)


def sum_by_rating_label(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Sum counts by shard and star code, with labels, as control totals for the export."""
    counts = unpivot_star_counts(
        read_table(spark, inputs, "app_ratings"), [SUFFIX_COLUMN]
    )
    totals = group_totals(
        counts, [SUFFIX_COLUMN, "rating"], "total_count", "total_count"
    )
    return totals.withColumn("label", star_label(col("rating")))


def sort_by_keys(
    spark: SparkSession, inputs: Inputs, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the ratings export rows in output order, without writing any files."""
    return ordered_ratings(spark, inputs, RunCalendar(run_date))


def reformat_date(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count rows per rating date and format each date for reports, file names and shards."""
    date_formats = {
        "month": dates.MONTH_FORMAT,
        "day_first": dates.DAY_FIRST_FORMAT,
        "stamp": dates.YEAR_MONTH_FORMAT,
        "shard": dates.SHARD_FORMAT,
    }
    return (
        having(read_table(spark, inputs, "app_ratings"), "date")
        .groupBy("date")
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {name: date_format("date", fmt) for name, fmt in date_formats.items()}
        )
    )
