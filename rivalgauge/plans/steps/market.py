"""Steps that transform app downloads into the market share report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide

from rivalgauge.functions import measures
from rivalgauge.operators.filters import filter_by_countries
from rivalgauge.operators.groups import group_totals, with_rank, with_total
from rivalgauge.operators.market import ranking_order, parse_download_months
from rivalgauge.periods import MonthRange
from rivalgauge.plans.market import company_totals, focal_company_benchmark
from rivalgauge.settings import BENCHMARK_COUNTRIES, BENCHMARK_MONTHS, OWN_COMPANY
from rivalgauge.sources.tables import Inputs, read_table


def country_period_filter(
    spark: SparkSession,
    inputs: Inputs,
    countries: Sequence[str] = BENCHMARK_COUNTRIES,
    months: MonthRange = BENCHMARK_MONTHS,
) -> DataFrame:
    """Filter downloads to the benchmark countries and months, parsing `month` as a date."""
    downloads = read_table(spark, inputs, "app_downloads")
    return parse_download_months(filter_by_countries(downloads, countries), months)


def grand_total(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Sum downloads per country to get the market share denominator."""
    return group_totals(company_totals(spark, inputs), ["country"], "tt", "total_tt")


def attach_total(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each company's downloads with a column for the country total."""
    return with_total(company_totals(spark, inputs), ["country"], "tt", "total_tt")


def share_of_total(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each company's unrounded share of downloads per country."""
    return attach_total(spark, inputs).withColumn("share", try_divide("tt", "total_tt"))


def rounded_percent(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each share with its published integer percentage; these may not sum to 100."""
    percentage = measures.rounded_percent("tt", "total_tt")
    return share_of_total(spark, inputs).withColumn("percentage", percentage)


def company_rank(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank companies by downloads within each country, breaking ties by name."""
    return with_rank(company_totals(spark, inputs), ["country"], ranking_order("tt"))


def sort_by_measure(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Sort company totals across all countries by downloads, descending."""
    return company_totals(spark, inputs).orderBy(*ranking_order("tt"), "country")


def focal_company(
    spark: SparkSession, inputs: Inputs, company: str = OWN_COMPANY
) -> DataFrame:
    """Return a company's share and rank wherever it has downloads, with no country filter."""
    return focal_company_benchmark(spark, inputs, company, countries=None)
