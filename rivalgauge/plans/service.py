"""Build reports from traffic API responses and maintain the traffic history table.

Reports only use responses whose requested range matches `months` exactly. This defaults to the
three months before the run date.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, date_format, posexplode, when

from rivalgauge.functions.dates import DAY_FIRST_FORMAT, MONTH_FORMAT, to_utc_date
from rivalgauge.functions.measures import or_zero, truncate_to_integer
from rivalgauge.operators.groups import join_summary, per_group
from rivalgauge.operators.payloads import (
    AUDIENCE,
    ENDPOINTS,
    VISITS,
    get_valid_entries,
    filter_by_request_months,
    align_audience_with_visits,
    explode_entries,
    find_missing_responses,
    newest_figures,
    get_tracked_responses,
    with_entries,
)
from rivalgauge.operators.series import monthly_sums, with_growth
from rivalgauge.periods import MonthRange, RunCalendar
from rivalgauge.plans.layout import dataset_folder, error_table
from rivalgauge.session import checkpoint
from rivalgauge.settings import RUN_DATE
from rivalgauge.sources.csv_datasets import write_csv
from rivalgauge.sources.folders import (
    Folder,
    Location,
    resolve_output_folder,
    scratch_folder,
)
from rivalgauge.sources.tables import Inputs, read_table
from rivalgauge.sources.upserts import UpsertTable, quarantine

REPORT_PROJECT = "key_brands"
# One task can aggregate this many values (one per domain and month) in a few megabytes.
FIGURES_PER_TASK = 200_000


@dataclass(frozen=True)
class ServiceReport:
    """A report built from the latest API responses for the tracked domains."""

    dataset_key: str
    endpoints: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]
    headers: tuple[str, ...]
    order: tuple[str, ...] = ()

    def answers(
        self, spark: SparkSession, inputs: Inputs, months: MonthRange
    ) -> DataFrame:
        """Return the latest responses for `months`, checkpointed so they are parsed only once."""
        tables = (
            read_table(spark, inputs, name)
            for name in ("company_domains", "api_responses")
        )
        return checkpoint(get_tracked_responses(*tables, months, self.endpoints))

    def by_company(self, months: MonthRange) -> "ServiceReport":
        """Return a copy of this report that partitions the responses for `months` by company.

        Each response is shuffled once, instead of shuffling its monthly entries for the
        aggregation and again for the growth calculation.
        """
        responses_per_task = FIGURES_PER_TASK // len(months)
        build = partial(
            per_group, groups=["company"], step=self.build, size=responses_per_task
        )
        return replace(self, build=build)

    def rows(
        self, answers: DataFrame, output: Folder, calendar: RunCalendar
    ) -> DataFrame:
        """Write rejected domains to the report's error table and return the report rows."""
        rejected = (
            find_missing_responses(answers, self.endpoints)
            .filter("rejected")
            .drop("rejected")
        )
        error_table(output, f"{calendar.stamp}_{self.dataset_key}").write_table(
            rejected
        )
        # Sorting reads its input twice, so checkpoint first to avoid recomputing the aggregation.
        return checkpoint(self.build(answers)) if self.order else self.build(answers)

    def for_export(self, df: DataFrame) -> DataFrame:
        """Apply the report's sort order, if any, and the headers that the dashboards expect."""
        return (df.orderBy(*self.order) if self.order else df).toDF(*self.headers)

    def write(
        self, answers: DataFrame, output: Folder, calendar: RunCalendar
    ) -> DataFrame:
        """Write the error table and the CSV dataset, and return the report rows."""
        report_df = self.rows(answers, output, calendar)
        target = dataset_folder(output, REPORT_PROJECT, self.dataset_key, calendar)
        write_csv(self.for_export(report_df), target)
        return report_df

    def run(
        self, inputs: Inputs, output: Folder, run_date: date, months: MonthRange | None
    ) -> DataFrame:
        """Build and write the report for `months` (default: the three before the run date)."""
        calendar = RunCalendar(run_date)
        responses = self.answers(output.spark, inputs, months or calendar.recent_months)
        return self.write(responses, output, calendar)


def _aggregate_by_month(entries: DataFrame, *measures: str) -> DataFrame:
    """Sum entries by month (`yyyy-MM`) and company, and add the first measure's growth rate."""
    monthly = monthly_sums(
        entries.withColumnRenamed("entry_date", "month"), ["company"], *measures
    )
    return with_growth(monthly, ["company"], measures[0]).select(
        date_format("month", MONTH_FORMAT).alias("month"),
        "company",
        *measures,
        "growth",
    )


def _company_traffic(answers: DataFrame) -> DataFrame:
    visits = col("value")
    return _aggregate_by_month(get_valid_entries(answers, VISITS), "value").select(
        "month",
        "company",
        visits.alias("total_visit"),
        visits.alias("unique_visit"),
        "growth",
    )


def _audience_and_visits(answers: DataFrame) -> DataFrame:
    return _aggregate_by_month(
        align_audience_with_visits(answers), "audience", "visits"
    ).withColumnsRenamed(
        {"audience": "deduplicated_audience", "visits": "total_visits"}
    )


def _domain_audience(answers: DataFrame) -> DataFrame:
    return get_valid_entries(answers, AUDIENCE).select(
        "company",
        "domain",
        date_format("entry_date", DAY_FIRST_FORMAT).alias("date"),
        truncate_to_integer(col("value")).alias("dedup_audience"),
    )


# The headers must match the field names that the dashboards use for these datasets.
_GROWTH_HEADER = "Unique Visit Growth from Last Month"
COMPANY_TRAFFIC = ServiceReport(
    "company_traffic",
    (VISITS,),
    _company_traffic,
    headers=("Month", "Company", "Total Visit", "Unique Visit", _GROWTH_HEADER),
    order=("month", "company"),
)
AUDIENCE_AND_VISITS = ServiceReport(
    "audience_and_visits",
    ENDPOINTS,
    _audience_and_visits,
    headers=(
        "Month",
        "Company",
        "Deduplicated Audience",
        "Total Visits",
        _GROWTH_HEADER,
    ),
    order=("month", "company"),
)
DOMAIN_AUDIENCE = ServiceReport(
    "dedup_audience",
    (AUDIENCE,),
    _domain_audience,
    headers=("company", "domain", "date", "dedup_audience"),
)


def company_traffic_report(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    run_date: date = RUN_DATE,
    months: MonthRange | None = None,
) -> DataFrame:
    """Export each company's recent monthly visits, summed across its domains, with growth rates.

    Only each domain's latest response is used; if it is invalid, the domain is written to the
    error table. `unique_visit` is a placeholder for the dashboards and duplicates the total.
    """
    return COMPANY_TRAFFIC.run(
        inputs, resolve_output_folder(spark, output_dir), run_date, months
    )


def audience_visits_report(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    run_date: date = RUN_DATE,
    months: MonthRange | None = None,
) -> DataFrame:
    """Export each company's audience and visits, aligned by date, with audience growth rates.

    Domains without a valid latest response from both endpoints are written to the error table.
    """
    return AUDIENCE_AND_VISITS.run(
        inputs, resolve_output_folder(spark, output_dir), run_date, months
    )


def domain_audience_report(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    run_date: date = RUN_DATE,
    months: MonthRange | None = None,
) -> DataFrame:
    """Export each tracked domain's deduplicated audience per date, truncated to an integer."""
    return DOMAIN_AUDIENCE.run(
        inputs, resolve_output_folder(spark, output_dir), run_date, months
    )


def api_rejects(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    run_date: date = RUN_DATE,
    months: MonthRange | None = None,
) -> DataFrame:
    """Return tracked domains missing from this month's reports, with reasons and attempt counts.

    Also writes them to an error table that includes the raw response bodies.
    """
    calendar = RunCalendar(run_date)
    months = months or calendar.recent_months
    responses = read_table(spark, inputs, "api_responses")
    company_domains = read_table(spark, inputs, "company_domains")
    tracked_responses = get_tracked_responses(
        company_domains, responses, months, ENDPOINTS
    )
    attempts = (
        filter_by_request_months(responses, months)
        .groupBy("domain", "endpoint")
        .agg(count_distinct("response_id").alias("attempts"))
    )
    rejects = (
        find_missing_responses(tracked_responses, ENDPOINTS)
        .transform(join_summary, attempts, ["domain", "endpoint"], "left")
        .withColumn("attempts", or_zero("attempts"))
    )
    target = error_table(
        resolve_output_folder(spark, output_dir), f"{calendar.stamp}_missing_domains"
    )
    return target.write_table(rejects).select(
        "company", "domain", "endpoint", "reason", "rejected", "attempts", "response_id"
    )


def flatten_payloads(
    spark: SparkSession, inputs: Inputs, endpoints: Sequence[str] = ENDPOINTS
) -> DataFrame:
    """Flatten stored responses to one row per entry; invalid dates yield a null `entry_date`."""
    responses = read_table(spark, inputs, "api_responses").filter(
        col("endpoint").isin(*endpoints)
    )
    return (
        with_entries(responses, endpoints)
        .select("response_id", "domain", "endpoint", "entries")
        .distinct()
        .select("*", posexplode("entries").alias("index", "entry"))
        .select(
            "response_id",
            (col("index") + 1).alias("entry_no"),
            "domain",
            "endpoint",
            "entry.entry_date",
            or_zero("entry.value").alias("value"),
        )
    )


def traffic_history_merge(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    batch_months: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert monthly response batches into `traffic_history`, keeping the latest value per key.

    A batch holds the responses fetched in one UTC month (`yyyy-MM`); all are merged by default.
    The merge is idempotent and independent of batch order. Invalid responses are quarantined.
    """
    output = resolve_output_folder(spark, output_dir)
    batch_month = col("pull")
    responses = read_table(spark, inputs, "api_responses")
    fetch_date = to_utc_date(col("fetched_at"))
    batched = responses.withColumn("pull", date_format(fetch_date, MONTH_FORMAT))
    if batch_months is not None:
        batched = batched.filter(batch_month.isin(list(batch_months)))
    parsed = with_entries(batched).withColumn("body", when(~col("sound"), col("body")))
    with scratch_folder(spark) as staging_dir:
        # Parse once and partition by batch, so that each upsert reads only its own responses.
        staged = (staging_dir / "responses").write_table(parsed, "pull")
        invalid_df = staged.filter(~col("sound")).select(responses.columns)
        quarantine(error_table(output, "broken_responses"), invalid_df.schema).upsert(
            invalid_df
        )
        valid_df = staged.filter("sound")
        history = _history_table(output)
        for month in batch_months or sorted(
            row.pull for row in staged.select(batch_month).distinct().collect()
        ):
            entries = explode_entries(valid_df.filter(batch_month == month))
            history.upsert(entries.withColumn("value", or_zero("value")))
    return history.read()


def read_traffic_history(spark: SparkSession, output_dir: Location) -> DataFrame:
    """Read the table maintained by `traffic_history_merge` without writing anything."""
    return _history_table(Folder(spark, output_dir)).read()


def _history_table(output: Folder) -> UpsertTable:
    schema = """
        domain string, endpoint string, entry_date date, value double,
        response_id bigint, fetched_at timestamp_ltz"""
    return UpsertTable(output / "traffic_history", schema, newest_figures)
