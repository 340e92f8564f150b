"""Warehouse web traffic jobs: rollups, growth metrics and domain-to-company attribution."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from rivalgauge.functions.arrays import count_where
from rivalgauge.functions.dates import month_index, month_start, shift_month
from rivalgauge.functions.measures import or_zero, relative_change, sum_or_zero
from rivalgauge.operators.filters import having, filter_by_months
from rivalgauge.operators.graphs import connected_components
from rivalgauge.operators.groups import group_totals, join_summary, top_rows
from rivalgauge.operators.payloads import get_tracked_domains
from rivalgauge.operators.series import (
    sum_visits_by_company,
    monthly_sums,
    period_sums,
    single_months,
    with_growth,
)
from rivalgauge.periods import MonthRange, RunCalendar, add_months
from rivalgauge.settings import REPORT_COUNTRY, RUN_DATE
from rivalgauge.sources.stored_sql import run_sql, window_values
from rivalgauge.sources.tables import Inputs, read_table

COUNTRY_REPORT = """
SELECT company,
       count(*) AS row_count,
       coalesce(sum(visits), 0) AS visits,
       min(month) AS first_month,
       max(month) AS last_month
FROM traffic_data
WHERE country = :country
  AND month BETWEEN CAST(:start_date AS DATE) AND CAST(:end_date AS DATE)
GROUP BY company
"""


def parameterized_query(
    spark: SparkSession,
    inputs: Inputs,
    sql: str = COUNTRY_REPORT,
    country: str = REPORT_COUNTRY,
    run_date: date = RUN_DATE,
    compact_dates: bool = False,
) -> DataFrame:
    """Run a stored SQL report for one country over the two years before the run date.

    The query can reference `:country`, `:start_date` and `:end_date`. The default query sums visits
    per company. Set `compact_dates` for reports that compare the dates with shard suffixes.
    """
    params = {"country": country, **window_values(RunCalendar(run_date), compact_dates)}
    return run_sql(spark, inputs, sql, params)


def attribute_domains(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Sum monthly visits per company using the user's domain lists instead of warehouse labels.

    A domain listed by several companies counts toward each of them.
    """
    traffic_df = having(read_table(spark, inputs, "traffic_data"), "domain", "month")
    tracked_domains_df = get_tracked_domains(
        read_table(spark, inputs, "company_domains")
    )
    attributed_df = sum_visits_by_company(
        monthly_sums(traffic_df, ["domain"], "visits"), tracked_domains_df
    )
    return attributed_df.select("month", "company", "visits", "domains")


def recent_months(
    spark: SparkSession, inputs: Inputs, run_date: date = RUN_DATE
) -> DataFrame:
    """Sum visits per company over the dashboards' trailing one-, two- and three-month windows."""
    months = RunCalendar(run_date).recent_months
    min_span = month_index(lit(months.last)) - month_index("month") + 1
    return (
        filter_by_months(read_table(spark, inputs, "traffic_data"), months)
        .groupBy("company", month_start("month").alias("month"))
        .agg(count("*").alias("row_count"), F.sum("visits").alias("visits"))
        .withColumn("span", explode(sequence(min_span, lit(len(months)))))
        .groupBy("span", "company")
        .agg(
            F.sum("row_count").alias("row_count"), sum_or_zero("visits").alias("visits")
        )
    )


def month_over_month_growth(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute monthly visits and month-over-month growth per company and country."""
    series_keys = ["company", "country"]
    traffic_df = having(
        read_table(spark, inputs, "traffic_data"), *series_keys, "month"
    )
    return with_growth(
        monthly_sums(traffic_df, series_keys, "visits"), series_keys, "visits"
    )


def year_over_year_traffic(
    spark: SparkSession, inputs: Inputs, run_date: date = RUN_DATE
) -> DataFrame:
    """Build a dense two-year series per company with a three-month rolling mean and YoY growth."""
    window = RunCalendar(run_date).trailing_window
    months = MonthRange(add_months(window.first, -12), window.last)
    traffic_df = having(
        filter_by_months(read_table(spark, inputs, "traffic_data"), months), "company"
    )

    def lag_visits(num_months: int) -> Column:
        return get("sums", col("offset") + 12 - num_months)

    window_visits = F.slice("sums", 13, len(window))
    rolling_visits = [lag_visits(num_months) for num_months in range(3)]
    non_null_count = sum(visits.isNotNull().cast("int") for visits in rolling_visits)
    return (
        period_sums(traffic_df, ["company"], "visits", single_months(months))
        .filter(count_where(window_visits, lambda visits: visits.isNotNull()) > 0)
        .select("company", "sums", posexplode(window_visits).alias("offset", "visits"))
        .select(
            "company",
            shift_month(lit(window.first), col("offset")).alias("month"),
            "visits",
            try_divide(sum(map(or_zero, rolling_visits)), non_null_count).alias(
                "mean_3m"
            ),
            lag_visits(12).alias("visits_last_year"),
            relative_change("visits", lag_visits(12)).alias("yearly_growth"),
        )
    )


def growth_drivers(
    spark: SparkSession, inputs: Inputs, run_date: date = RUN_DATE, top_n: int = 3
) -> DataFrame:
    """Return each company's top domain-country pairs by absolute change in visits last month."""
    month = RunCalendar(run_date).report_month
    change = col("change")
    group_keys = ["company", "domain", "country"]
    traffic_df = filter_by_months(
        read_table(spark, inputs, "traffic_data"), MonthRange.ending(month, 2)
    )
    signed_visits = when(col("month") >= month, col("visits")).otherwise(-col("visits"))
    changes_df = (
        having(traffic_df, *group_keys, "visits")
        .groupBy(group_keys)
        .agg(F.sum(signed_visits).alias("change"))
        .filter(change != 0)
    )
    return (
        top_rows(
            changes_df, ["company"], [F.abs(change).desc(), "domain", "country"], top_n
        )
        .join(
            group_totals(changes_df, ["company"], "change", "company_change"), "company"
        )
        .select("company", "rank", "domain", "country", "change", "company_change")
        .withColumn("contribution", try_divide("change", "company_change"))
    )


def company_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group tracked companies that share domains, where summing traffic would double-count it.

    Each company is linked only to the alphabetically first company listing each of its domains,
    rather than to every company that lists them.
    """
    company_domains_df = read_table(spark, inputs, "company_domains")
    tracked_domains_df = get_tracked_domains(company_domains_df)
    domains_df = tracked_domains_df.groupBy("domain").agg(
        F.min("company").alias("first_lister"), (count("*") > 1).alias("is_shared")
    )
    edges_df = (
        join_summary(tracked_domains_df, domains_df.filter("is_shared"), ["domain"])
        .filter(col("company") != col("first_lister"))
        .select(col("company").alias("node"), col("first_lister").alias("lesser"))
    )
    domain_counts_df = domains_df.groupBy(col("first_lister").alias("company")).agg(
        count("*").alias("domains"), count_if("is_shared").alias("shared")
    )
    members_df = (
        company_domains_df.select("company")
        .distinct()
        .join(
            connected_components(edges_df).withColumnRenamed("node", "company"),
            "company",
            "left",
        )
        .select("company", coalesce("least", "company").alias("group_name"))
    )
    groups_df = (
        members_df.join(domain_counts_df, "company", "left")
        .groupBy("group_name")
        .agg(
            count("*").alias("group_size"),
            sum_or_zero("domains").alias("group_domains"),
            sum_or_zero("shared").alias("shared_domains"),
        )
    )
    return join_summary(members_df, groups_df, ["group_name"])
