"""Download totals, and each company's market rank and share."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc_nulls_last,
    first,
    lit,
    try_divide,
)

from rivalgauge.functions.dates import parse_month_prefix
from rivalgauge.operators.filters import having, filter_by_company
from rivalgauge.operators.groups import join_summary, with_rank
from rivalgauge.periods import MonthRange


def parse_download_months(
    downloads_df: DataFrame, months: MonthRange | None = None
) -> DataFrame:
    """Parse the prefix of `month` as a date, keeping valid rows that fall within `months`, if given.

    The range filter is applied to the raw string so that Parquet statistics can skip row groups.
    """
    raw_month = col("month")
    if months is not None:
        downloads_df = downloads_df.filter(
            (raw_month >= f"{months.first:%Y-%m}")
            & (raw_month < f"{months.stop:%Y-%m}")
        )
    return having(
        downloads_df.withColumn("month", parse_month_prefix(raw_month)), "month"
    )


def filter_valid_downloads(
    downloads_df: DataFrame, months: MonthRange | None = None
) -> DataFrame:
    """Keep rows with a valid month and a non-null country, company and download count."""
    return parse_download_months(
        having(downloads_df, "country", "company", "downloads"), months
    )


def ranking_order(measure: str) -> list[Column]:
    """Return the sort order for rankings: `measure` descending, then company name, nulls last."""
    return [desc_nulls_last(measure), asc_nulls_last("company")]


def with_rank_and_share(
    totals_df: DataFrame, market_keys: Sequence[str], measure: str
) -> DataFrame:
    """Add `rank`, the market `total` and `share`. Expects one row per market and company."""
    ranked_df = with_rank(
        totals_df, market_keys, ranking_order(measure), total_of=measure
    )
    return ranked_df.withColumn("share", try_divide(measure, "total"))


def get_company_rank_and_share(
    company: str, totals_df: DataFrame, market_keys: Sequence[str], measure: str
) -> DataFrame:
    """Return one company's `measure` and `rank` in each market, along with the market `total`.

    The rank matches `with_rank_and_share`, but is computed by counting higher-ranked companies.
    """
    value = col(measure)
    company_value = col("own")
    company_df = filter_by_company(totals_df, company).select(
        *market_keys, value.alias("own")
    )
    wins_tie = value.eqNullSafe(company_value) & (col("company") < company)
    ranks_higher = (
        (value > company_value)
        | (value.isNotNull() & company_value.isNull())
        | wins_tie
    )
    return (
        join_summary(totals_df, company_df, market_keys)
        .groupBy(*market_keys)
        .agg(
            lit(company).alias("company"),
            first(company_value).alias(measure),
            F.sum(value).alias("total"),
            (count_if(ranks_higher) + 1).cast("int").alias("rank"),
        )
    )
