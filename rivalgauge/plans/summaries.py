"""Benchmarks over large datasets, using mergeable aggregates with bounded error."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from rivalgauge.functions.dates import month_start, shift_month
from rivalgauge.operators.filters import having, filter_by_window
from rivalgauge.operators.groups import group_totals, with_total
from rivalgauge.operators.market import parse_download_months
from rivalgauge.operators.ratings import LISTING
from rivalgauge.periods import RECENT_MONTHS, RunCalendar
from rivalgauge.settings import RUN_DATE
from rivalgauge.sources.folders import Location, resolve_output_folder
from rivalgauge.sources.tables import Inputs, read_table

# A sketch retains 2^14 hashes: exact up to that cardinality, with a 0.8% standard error above it.
SKETCH_SIZE_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000


def approx_rated_apps(
    spark: SparkSession, inputs: Inputs, output_dir: Location | None = None
) -> DataFrame:
    """Estimate distinct rated apps per country, by month and over a rolling three-month window.

    Writes one theta sketch per country and month to `rated_app_sketches`. These can be unioned to
    estimate any range of months without rescanning the ratings.
    """
    app_hash = xxhash64("store", length("store"), "app_id")
    sketches = (
        having(read_table(spark, inputs, "app_ratings"), "date", *LISTING)
        .groupBy("country_code", month_start("date").alias("month"))
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg(app_hash, SKETCH_SIZE_BITS).alias("sketch"),
        )
    )
    stored_sketches = (
        resolve_output_folder(spark, output_dir) / "rated_app_sketches"
    ).write_table(sketches)
    is_same_month = col("months_on") == 0
    estimates = (
        stored_sketches.withColumn(
            "months_on", explode(lit(list(range(RECENT_MONTHS))))
        )
        .groupBy("country_code", shift_month("month", col("months_on")).alias("month"))
        .agg(
            F.max(when(is_same_month, col("row_count"))).alias("row_count"),
            F.max(when(is_same_month, theta_sketch_estimate("sketch"))).alias(
                "apps_1m"
            ),
            theta_sketch_estimate(theta_union_agg("sketch", SKETCH_SIZE_BITS)).alias(
                "apps_3m"
            ),
        )
    )
    return having(estimates, "row_count")


def approx_download_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the p50, p90 and p99 of app downloads per country and month."""
    downloads = having(read_table(spark, inputs, "app_downloads"), "country")
    quantiles = percentile_approx(
        "downloads", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        parse_download_months(downloads.filter(col("downloads") >= 0))
        .groupBy("country", "month")
        .agg(
            count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_market_leaders(
    spark: SparkSession,
    inputs: Inputs,
    run_date: date = RUN_DATE,
    min_share: float = 0.01,
) -> DataFrame:
    """Return companies with at least `min_share` of a country's web visits in the last two years.

    The result is exact: partial sums merge across tasks as well as a heavy hitters sketch would.
    """
    traffic = having(read_table(spark, inputs, "traffic_data"), "country", "company")
    recent_traffic = filter_by_window(
        traffic.filter(col("visits") > 0), RunCalendar(run_date).trailing_window
    )
    company_visits = group_totals(
        recent_traffic, ["country", "company"], "visits", "visits"
    )
    return (
        with_total(company_visits, ["country"], "visits", "country_visits")
        .select("country", "company", "country_visits", "visits")
        .withColumn("share", try_divide("visits", "country_visits"))
        .filter(col("share") >= min_share)
    )
