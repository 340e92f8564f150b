"""Market share jobs that break down each country's app downloads by company."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, posexplode, try_divide, when

from rivalgauge.functions.dates import shift_month
from rivalgauge.functions.measures import or_zero, relative_change, rounded_percent
from rivalgauge.operators.filters import (
    having,
    filter_by_countries,
    filter_by_months,
    filter_by_company_types,
)
from rivalgauge.operators.groups import group_totals, join_summary, top_rows, with_rank
from rivalgauge.operators.market import (
    ranking_order,
    parse_download_months,
    filter_valid_downloads,
    get_company_rank_and_share,
    with_rank_and_share,
)
from rivalgauge.operators.ratings import mean_stars, month_end_snapshots, rating_count
from rivalgauge.operators.series import monthly_sums, period_sums, single_months
from rivalgauge.periods import MonthRange, RunCalendar, add_months
from rivalgauge.settings import (
    BENCHMARK_COUNTRIES,
    BENCHMARK_MONTHS,
    ONLINE_TRAVEL,
    OWN_COMPANY,
    RUN_DATE,
    SEGMENTS,
)
from rivalgauge.sources.tables import Inputs, read_table


def company_totals(
    spark: SparkSession,
    inputs: Inputs,
    company_types: Sequence[str] = ONLINE_TRAVEL,
    months: MonthRange = BENCHMARK_MONTHS,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Return total downloads (`tt`) per country and company for the given company types and months.

    Downloads with a null company form their own group, so they still count toward the market total.
    """
    downloads = filter_by_company_types(
        read_table(spark, inputs, "app_downloads"), company_types
    )
    market_downloads = parse_download_months(
        filter_by_countries(downloads, countries), months
    )
    return group_totals(market_downloads, ["country", "company"], "downloads", "tt")


def market_share_report(
    spark: SparkSession,
    inputs: Inputs,
    company_types: Sequence[str] = ONLINE_TRAVEL,
    months: MonthRange = BENCHMARK_MONTHS,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Return each company's downloads, whole-percent share and rank per country (default: all)."""
    totals = company_totals(spark, inputs, company_types, months, countries)
    return _format_report_rows(with_rank_and_share(totals, ["country"], "tt"))


def _format_report_rows(ranked: DataFrame) -> DataFrame:
    percentage = rounded_percent("tt", "total").alias("percentage")
    return ranked.select("country", "company", "tt", percentage, "rank")


def focal_company_benchmark(
    spark: SparkSession,
    inputs: Inputs,
    company: str = OWN_COMPANY,
    countries: Sequence[str] | None = BENCHMARK_COUNTRIES,
    company_types: Sequence[str] = ONLINE_TRAVEL,
    months: MonthRange = BENCHMARK_MONTHS,
) -> DataFrame:
    """Return one company's market share report row for each of the given countries."""
    totals = company_totals(spark, inputs, company_types, months, countries)
    return _format_report_rows(
        get_company_rank_and_share(company, totals, ["country"], "tt")
    )


def _monthly_downloads(downloads: DataFrame, company_types: Sequence[str]) -> DataFrame:
    valid_downloads = filter_valid_downloads(
        filter_by_company_types(downloads, company_types)
    )
    return monthly_sums(valid_downloads, ["country", "company"], "downloads")


def rolling_market_share(
    spark: SparkSession,
    inputs: Inputs,
    run_date: date = RUN_DATE,
    company_types: Sequence[str] = ONLINE_TRAVEL,
    period_months: int = 12,
) -> DataFrame:
    """Return rolling `period_months` share and rank for each report month of the last two years."""
    window = RunCalendar(run_date).trailing_window
    periods = [MonthRange.ending(month, period_months) for month in window]
    downloads = filter_by_company_types(
        read_table(spark, inputs, "app_downloads"), company_types
    )
    valid_downloads = filter_valid_downloads(
        downloads, MonthRange(periods[0].first, window.last)
    )
    totals = (
        period_sums(valid_downloads, ["country", "company"], "downloads", periods)
        .select("country", "company", posexplode("sums").alias("offset", "downloads"))
        .withColumn("report_month", shift_month(lit(window.first), col("offset")))
        .select("report_month", "country", "company", "downloads")
    )
    ranked = with_rank_and_share(
        having(totals, "downloads"), ["report_month", "country"], "downloads"
    )
    return ranked.select(*totals.columns, "share", "rank")


def rank_movement(
    spark: SparkSession,
    inputs: Inputs,
    company_types: Sequence[str] = ONLINE_TRAVEL,
    top_n: int = 10,
) -> DataFrame:
    """Return the `top_n` companies per country and month, with their month-over-month rank change.

    The previous rank comes from the full ranking, even if the company was outside the top N.
    """
    monthly = _monthly_downloads(
        read_table(spark, inputs, "app_downloads"), company_types
    )
    ranked = with_rank(monthly, ["country", "month"], ranking_order("downloads"))
    previous_ranks = ranked.select(
        "country",
        shift_month("month", 1).alias("month"),
        "company",
        col("rank").alias("previous_rank"),
    )
    return (
        ranked.filter(col("rank") <= top_n)
        .join(previous_ranks, ["country", "month", "company"], "left")
        .withColumn("places_gained", col("previous_rank") - col("rank"))
    )


def segment_share_comparison(
    spark: SparkSession, inputs: Inputs, months: MonthRange = BENCHMARK_MONTHS
) -> DataFrame:
    """Return share and rank in each market segment, per country and worldwide (null country)."""
    all_types = sorted(
        {
            company_type
            for segment_types in SEGMENTS.values()
            for company_type in segment_types
        }
    )
    downloads = filter_by_company_types(
        read_table(spark, inputs, "app_downloads"), all_types
    )
    segment_aggs = [
        F.sum(when(col("company_type").isin(*segment_types), col("downloads"))).alias(
            segment
        )
        for segment, segment_types in SEGMENTS.items()
    ]
    country_downloads = (
        filter_valid_downloads(downloads, months)
        .groupBy("country", "company")
        .agg(*segment_aggs)
        .unpivot(["country", "company"], list(SEGMENTS), "segment", "downloads")
    )
    keys = ["segment", "country", "company"]
    totals = (
        having(country_downloads, "downloads")
        .groupingSets([keys, ["segment", "company"]], *keys)
        .agg(F.sum("downloads").alias("downloads"))
    )
    ranked = with_rank_and_share(totals, ["segment", "country"], "downloads")
    return ranked.select(*keys, "downloads", "share", "rank")


def market_concentration(
    spark: SparkSession, inputs: Inputs, company_types: Sequence[str] = ONLINE_TRAVEL
) -> DataFrame:
    """Return market concentration metrics and the market leader per country and month.

    `hhi` is the Herfindahl-Hirschman index, the sum of the squared shares. Only companies with
    positive downloads are included.
    """
    downloads = col("downloads")
    market_keys = ["country", "month"]
    monthly = _monthly_downloads(
        read_table(spark, inputs, "app_downloads"), company_types
    )
    active_companies = monthly.filter(downloads > 0)
    market_stats = active_companies.groupBy(market_keys).agg(
        count("*").alias("companies"),
        F.sum(downloads).alias("total"),
        (F.sum(downloads**2) / F.sum(downloads) ** 2).alias("hhi"),
    )
    leaders = (
        top_rows(active_companies, market_keys, ranking_order("downloads"), 3)
        .groupBy(market_keys)
        .agg(F.sum(downloads).alias("top3"), min_by("company", "rank").alias("leader"))
    )
    top3_share = (col("top3") / col("total")).alias("top3_share")
    return market_stats.join(leaders, market_keys).select(
        *market_keys, "companies", "hhi", top3_share, "leader"
    )


def app_versus_web_share(
    spark: SparkSession,
    inputs: Inputs,
    run_date: date = RUN_DATE,
    company_types: Sequence[str] = ONLINE_TRAVEL,
) -> DataFrame:
    """Compare each company's share of app downloads with its share of web visits, per country."""
    months = RunCalendar(run_date).recent_months
    keys = ["country", "company"]
    downloads = filter_valid_downloads(
        read_table(spark, inputs, "app_downloads"), months
    )
    traffic = having(
        filter_by_months(read_table(spark, inputs, "traffic_data"), months),
        *keys,
        "visits",
    )
    totals_by_company = (
        filter_by_company_types(downloads, company_types)
        .select(*keys, "downloads")
        .unionByName(
            filter_by_company_types(traffic, company_types).select(*keys, "visits"),
            allowMissingColumns=True,
        )
        .groupBy(keys)
        .agg(F.sum("downloads").alias("downloads"), F.sum("visits").alias("visits"))
    )
    totals_by_country = totals_by_company.groupBy("country").agg(
        F.sum("downloads").alias("all_downloads"), F.sum("visits").alias("all_visits")
    )
    return join_summary(totals_by_company, totals_by_country, ["country"]).select(
        *totals_by_company.columns,
        try_divide("downloads", "all_downloads").alias("download_share"),
        try_divide("visits", "all_visits").alias("visit_share"),
    )


def competitor_scorecard(
    spark: SparkSession, inputs: Inputs, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the report month's downloads, visits, growth and star rating per tracked company."""
    month = RunCalendar(run_date).report_month
    comparison_months = MonthRange(add_months(month, -1), month)

    def aggregate_with_growth(
        df: DataFrame, measure_col: str, growth_col: str
    ) -> DataFrame:
        previous = col("sums")[0]
        current = col("sums")[1]
        sums = period_sums(
            df, ["company"], measure_col, single_months(comparison_months)
        )
        growth = relative_change(current, previous)
        return sums.select(
            "company", current.alias(measure_col), growth.alias(growth_col)
        )

    downloads = parse_download_months(
        read_table(spark, inputs, "app_downloads"), comparison_months
    )
    visits = filter_by_months(
        read_table(spark, inputs, "traffic_data"), comparison_months
    )
    ratings = filter_by_months(
        read_table(spark, inputs, "app_ratings"), MonthRange(month, month), "date"
    )
    rating_stats = (
        month_end_snapshots(ratings)
        .groupBy(col("brand").alias("company"))
        .agg(F.sum(rating_count()).alias("ratings"), mean_stars().alias("stars"))
    )
    return (
        read_table(spark, inputs, "company_domains")
        .select("company")
        .distinct()
        .join(
            aggregate_with_growth(downloads, "downloads", "download_growth"),
            "company",
            "left",
        )
        .join(
            aggregate_with_growth(visits, "visits", "visit_growth"), "company", "left"
        )
        .join(rating_stats, "company", "left")
        .withColumn("ratings", or_zero("ratings"))
    )
