"""Monthly time series. With one row per month, a series fits in a single window partition."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lag,
    struct,
    when,
)

from rivalgauge.functions.dates import month_start
from rivalgauge.functions.measures import growth, sum_or_zero
from rivalgauge.operators.groups import join_summary
from rivalgauge.periods import MonthRange


def monthly_sums(df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Sum `measures` by key and calendar month of the `month` column; all-null groups sum to 0."""
    return df.groupBy(*keys, month_start("month").alias("month")).agg(
        *(sum_or_zero(measure).alias(measure) for measure in measures)
    )


def with_growth(monthly: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Add `previous_month` and the `growth` of `measure` relative to the series' previous row.

    Missing months are not filled, so the previous row may be several months earlier.
    """
    window = Window.partitionBy(*keys).orderBy("month")
    lagged = {
        "previous_month": lag("month").over(window),
        "_before": lag(measure).over(window),
    }
    return (
        monthly.withColumns(lagged)
        .withColumn("growth", growth(col(measure), col("_before")))
        .drop("_before")
    )


def period_sums(
    df: DataFrame, keys: Sequence[str], measure: str, periods: Iterable[MonthRange]
) -> DataFrame:
    """Sum `measure` by key into a `sums` array with one element per period, null if it has no data.

    Uses a single shuffle and duplicates no rows, even when periods overlap.
    """
    month = col("month")
    sums = [
        F.sum(when((month >= period.first) & (month < period.stop), col(measure)))
        for period in periods
    ]
    return df.groupBy(*keys).agg(array(*sums).alias("sums"))


def single_months(months: MonthRange) -> list[MonthRange]:
    """Split `months` into single-month ranges."""
    return [MonthRange(month, month) for month in months]


def sum_visits_by_company(
    monthly_visits: DataFrame, company_domains: DataFrame
) -> DataFrame:
    """Sum monthly `visits` across the domains that each company lists.

    Each domain's months are collected into one row first, so the join stays a many-to-one lookup
    even when many companies list the same domain.
    """
    domain_histories = monthly_visits.groupBy("domain").agg(
        collect_list(struct("month", "visits")).alias("months")
    )
    return (
        join_summary(company_domains, domain_histories, ["domain"])
        .select("company", inline("months"))
        .groupBy("company", "month")
        .agg(F.sum("visits").alias("visits"), count("*").alias("domains"))
    )
