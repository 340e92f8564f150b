"""Streaming jobs over the warehouse's ratings and downloads."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, try_divide

from rivalgauge.functions.measures import sum_or_zero
from rivalgauge.operators.filters import having, filter_by_company_types
from rivalgauge.operators.groups import latest, with_total
from rivalgauge.operators.market import filter_valid_downloads
from rivalgauge.operators.ratings import (
    LISTING,
    SNAPSHOT_ORDER,
    STAR_COLUMNS,
    long_ratings,
)
from rivalgauge.operators.series import monthly_sums
from rivalgauge.periods import RunCalendar
from rivalgauge.settings import ONLINE_TRAVEL, RUN_DATE
from rivalgauge.sources.folders import Folder, Location, resolve_output_folder
from rivalgauge.sources.shards import SUFFIX_COLUMN
from rivalgauge.sources.tables import Inputs, read_stream
from rivalgauge.sources.upserts import UpsertTable
from rivalgauge.streaming.runner import (
    aggregate_table,
    append_stream,
    run_foreach_batch,
    upsert_aggregate,
)

_SNAPSHOTS_SCHEMA = """
    store string, app_id string, country_code string, date date, brand string,
    one bigint, two bigint, three bigint, four bigint, five bigint, table_suffix string"""
_TOTALS_SCHEMA = "country string, month date, company string, downloads bigint"
_TOTAL_KEY = ("country", "month", "company")


def stream_ratings_export(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    run_date: date = RUN_DATE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append new ratings to `long_ratings`, one row per star level, and return its summary counts.

    Includes all dated shards from the start of the trailing window onward.
    """
    suffix = col(SUFFIX_COLUMN)
    total_count = col("total_count")
    first_shard = f"{RunCalendar(run_date).trailing_window.first:%Y%m%d}"
    ratings = read_stream(spark, inputs, "app_ratings", files_per_batch)
    recent_ratings = ratings.filter((suffix >= first_shard) & suffix.rlike("^[0-9]"))
    folder = resolve_output_folder(spark, output_dir) / "long_ratings"
    return (
        append_stream(long_ratings(recent_ratings, SUFFIX_COLUMN), folder)
        .groupBy(SUFFIX_COLUMN, "rating")
        .agg(
            count("*").alias("row_count"),
            count_if(total_count.isNull()).alias("null_counts"),
            sum_or_zero(total_count).alias("total_count"),
        )
    )


def stream_latest_ratings(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest snapshot of each app listing into `latest_ratings`.

    A restatement in a later shard replaces a snapshot, but a late-arriving older one does not.
    The output table is the stream's only state.
    """
    ratings = having(
        read_stream(spark, inputs, "app_ratings", files_per_batch), "date", *LISTING
    )
    snapshots = ratings.select(*LISTING, "date", "brand", *STAR_COLUMNS, SUFFIX_COLUMN)
    folder = resolve_output_folder(spark, output_dir) / "latest_ratings"
    run_foreach_batch(snapshots, folder, _latest_ratings_table(folder).upsert)
    return _latest_ratings_table(folder).read()


def read_latest_ratings(spark: SparkSession, output_dir: Location) -> DataFrame:
    """Read the current output of `stream_latest_ratings` without starting a stream or writing."""
    return _latest_ratings_table(Folder(spark, output_dir) / "latest_ratings").read()


def _latest_ratings_table(folder: Folder) -> UpsertTable:
    deduplicate = partial(latest, keys=LISTING, order=[*SNAPSHOT_ORDER, "brand"])
    return UpsertTable(folder / "table", _SNAPSHOTS_SCHEMA, deduplicate)


def stream_market_share(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    company_types: Sequence[str] = ONLINE_TRAVEL,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain monthly downloads per country and company in `market_totals` and return the shares.

    Shares are computed on read, so a correction rewrites one row rather than the whole market.
    """
    downloads = read_stream(spark, inputs, "app_downloads", files_per_batch)
    valid_downloads = filter_valid_downloads(
        filter_by_company_types(downloads, company_types)
    )
    monthly_totals = monthly_sums(valid_downloads, ["country", "company"], "downloads")
    output = resolve_output_folder(spark, output_dir)
    folder = output / "market_totals"
    upsert_aggregate(
        monthly_totals, aggregate_table(folder, _TOTALS_SCHEMA, _TOTAL_KEY), folder
    )
    return read_market_share(spark, output.path)


def read_market_share(spark: SparkSession, output_dir: Location) -> DataFrame:
    """Compute shares from the `stream_market_share` totals without starting a stream or writing."""
    folder = Folder(spark, output_dir) / "market_totals"
    totals = aggregate_table(folder, _TOTALS_SCHEMA, _TOTAL_KEY).read()
    return with_total(totals, ["country", "month"], "downloads", "total").select(
        *_TOTAL_KEY, "downloads", try_divide("downloads", "total").alias("share")
    )
