"""Row filters shared by reports. All of them are pushed down to the Parquet scan."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rivalgauge.operators.groups import join_summary
from rivalgauge.periods import MonthRange


def having(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`."""
    for column in columns:
        rows = rows.filter(col(column).isNotNull())
    return rows


def filter_since(
    rows: DataFrame, start_date: date, date_col: str = "month"
) -> DataFrame:
    """Keep rows dated on or after `start_date`."""
    return rows.filter(col(date_col) >= start_date)


def filter_by_months(
    rows: DataFrame, months: MonthRange, date_col: str = "month"
) -> DataFrame:
    """Keep rows dated on any day within `months`."""
    return rows.filter((col(date_col) >= months.first) & (col(date_col) < months.stop))


def filter_by_window(
    rows: DataFrame, months: MonthRange, date_col: str = "month"
) -> DataFrame:
    """Keep rows dated from the first day of the first month through the first day of the last."""
    return rows.filter(col(date_col).between(months.first, months.last))


def filter_by_company_types(rows: DataFrame, company_types: Sequence[str]) -> DataFrame:
    """Keep rows whose company type exactly matches one of `company_types`."""
    return rows.filter(col("company_type").isin(list(company_types)))


def filter_by_countries(rows: DataFrame, countries: Sequence[str] | None) -> DataFrame:
    """Keep rows for the given countries, or for any non-null country if `countries` is None."""
    if countries is None:
        return having(rows, "country")
    return rows.filter(col("country").isin(list(countries)))


def filter_by_company(rows: DataFrame, company: str) -> DataFrame:
    """Keep rows for the given company."""
    return rows.filter(col("company") == company)


def filter_tracked_companies(rows: DataFrame, tracked_df: DataFrame) -> DataFrame:
    """Keep rows whose company appears in `tracked_df`. Duplicates there do not multiply rows.

    The company list grows with the data, so Spark decides from its size whether to broadcast it.
    """
    companies_df = having(tracked_df, "company").select("company").distinct()
    return join_summary(rows, companies_df, ["company"], "left_semi")
