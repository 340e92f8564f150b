"""Data quality checks that catch bad values before they distort a report."""

import math
import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    dayofmonth,
    inline,
    lag,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from rivalgauge.functions.arrays import array_median, evaluate_once
from rivalgauge.functions.dates import parse_month_prefix, month_index, shift_month
from rivalgauge.functions.measures import relative_change, sum_or_zero
from rivalgauge.operators.filters import having, filter_by_months
from rivalgauge.operators.groups import latest
from rivalgauge.operators.payloads import (
    RESPONSE_ORDER,
    VISITS,
    filter_by_request_months,
    explode_entries,
    parse_valid_responses,
)
from rivalgauge.operators.ratings import STAR_COLUMNS
from rivalgauge.operators.series import monthly_sums
from rivalgauge.periods import RunCalendar
from rivalgauge.settings import RUN_DATE
from rivalgauge.sources.tables import Inputs, read_table

SERIES = ("domain", "country")

# Target number of rows per task when counting duplicates.
ROWS_PER_TASK = 1_000_000


def input_quality_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count duplicates and rows with an invalid company, period or measure per warehouse table."""
    month = col("month")
    checks = [
        ("app_ratings", "brand", col("date").isNull(), STAR_COLUMNS),
        ("app_downloads", "company", parse_month_prefix(month).isNull(), ["downloads"]),
        ("traffic_data", "company", ~dayofmonth(month).eqNullSafe(1), ["visits"]),
    ]
    reports = [
        _count_quality_issues(
            read_table(spark, inputs, name), name, col(company), bad_period, measures
        )
        for name, company, bad_period, measures in checks
    ]
    return reduce(lambda left, right: left.unionByName(right), reports)


def _count_quality_issues(
    df: DataFrame,
    name: str,
    company: Column,
    bad_period: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Count quality issues, checking each distinct row once and weighting it by its occurrences."""
    occurrences = col("count")
    issue_conditions = {
        "no_company": company.isNull() | (company == ""),
        "padded_company": company.startswith(" ") | company.endswith(" "),
        "bad_period": bad_period,
        "null_measure": reduce(
            operator.or_, (col(measure).isNull() for measure in measures)
        ),
        "negative_measure": reduce(
            operator.or_, (col(measure) < 0 for measure in measures)
        ),
    }
    return _count_row_occurrences(df).select(
        lit(name).alias("table_name"),
        sum_or_zero(occurrences).alias("row_count"),
        sum_or_zero(occurrences - 1).alias("repeated_rows"),
        *(
            sum_or_zero(when(condition, occurrences)).alias(issue)
            for issue, condition in issue_conditions.items()
        ),
    )


def _count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its `count`, scaling the number of partitions with table size.

    Duplicates are rare, so map-side aggregation would just hold an entire input split in memory,
    uncompressed. Repartitioning first sends identical rows to the same task, where they collapse
    into a single entry.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(df.count() / ROWS_PER_TASK))
    # Skip floating-point columns: Spark normalises them for grouping, forcing a second shuffle.
    partition_keys = [
        name for name, dtype in df.dtypes if dtype not in ("float", "double")
    ]
    return df.repartition(num_partitions, *partition_keys).groupBy(df.columns).count()


def _monthly_visits(traffic: DataFrame) -> DataFrame:
    return monthly_sums(having(traffic, *SERIES, "month", "visits"), SERIES, "visits")


def traffic_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find ranges of missing months per domain and country, which would distort growth rates."""
    series_window = Window.partitionBy(*SERIES).orderBy("month")
    previous_month = lag("month").over(series_window)
    return (
        _monthly_visits(read_table(spark, inputs, "traffic_data"))
        .select(
            *SERIES,
            shift_month(previous_month, 1).alias("gap_start"),
            shift_month("month", -1).alias("gap_end"),
            (month_index("month") - month_index(previous_month) - 1).alias(
                "missing_months"
            ),
            lag("visits").over(series_window).alias("visits_before"),
            col("visits").alias("visits_after"),
        )
        .filter(col("missing_months") > 0)
    )


def traffic_anomalies(
    spark: SparkSession,
    inputs: Inputs,
    run_date: date = RUN_DATE,
    factor: float = 3.0,
    baseline_months: int = 12,
    min_figures: int = 6,
) -> DataFrame:
    """Find monthly visits more than `factor` times above or below their series' rolling median.

    The median covers the preceding `baseline_months` months and requires at least `min_figures`
    data points. The run month is excluded because it is incomplete.
    """
    visits = col("visits")
    baseline = col("baseline")
    is_complete_month = col("month") < RunCalendar(run_date).recent_months.stop
    series_window = Window.partitionBy(*SERIES).orderBy(month_index("month"))
    baseline_window = series_window.rangeBetween(-baseline_months, -1)
    anomaly_type = when(visits > baseline * factor, "spike").when(
        visits * factor < baseline, "drop"
    )
    return (
        _monthly_visits(
            read_table(spark, inputs, "traffic_data").filter(is_complete_month)
        )
        .withColumn("earlier", collect_list(visits).over(baseline_window))
        .filter(size("earlier") >= min_figures)
        .withColumn("baseline", evaluate_once(array_median(col("earlier"))))
        .filter((baseline > 0) & anomaly_type.isNotNull())
        .withColumns({"ratio": visits / baseline, "kind": anomaly_type})
        .drop("earlier")
    )


def traffic_revisions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find visit counts that the traffic API has revised since first reporting them."""
    valid_responses = parse_valid_responses(
        read_table(spark, inputs, "api_responses"), [VISITS]
    ).distinct()
    version = struct(*RESPONSE_ORDER, "value")
    return (
        having(explode_entries(valid_responses), "value")
        .groupBy("domain", "entry_date")
        .agg(
            count("*").alias("versions"),
            F.min(version)["value"].alias("first_visits"),
            F.max(version)["value"].alias("last_visits"),
        )
        .filter(col("first_visits") != col("last_visits"))
        .withColumn("revision", relative_change("last_visits", "first_visits"))
    )


def api_warehouse_reconciliation(
    spark: SparkSession, inputs: Inputs, run_date: date = RUN_DATE
) -> DataFrame:
    """Reconcile recent visits in each domain's latest valid API response with the warehouse."""
    months = RunCalendar(run_date).recent_months
    responses = filter_by_request_months(
        read_table(spark, inputs, "api_responses"), months
    )
    entries = (
        latest(parse_valid_responses(responses, [VISITS]), ["domain"], RESPONSE_ORDER)
        .select("domain", inline("entries"))
        .toDF("domain", "month", "api_visits")
    )
    traffic = having(read_table(spark, inputs, "traffic_data"), "domain", "visits")
    api_totals = monthly_sums(
        filter_by_months(entries, months), ["domain"], "api_visits"
    )
    warehouse_totals = monthly_sums(
        filter_by_months(traffic, months), ["domain"], "visits"
    )
    status = (
        when(col("visits").isNull(), "api_only")
        .when(col("api_visits").isNull(), "warehouse_only")
        .otherwise("both")
    )
    return (
        api_totals.join(warehouse_totals, ["domain", "month"], "full")
        .withColumns({"status": status, "ratio": try_divide("api_visits", "visits")})
        .withColumnRenamed("visits", "warehouse_visits")
    )
