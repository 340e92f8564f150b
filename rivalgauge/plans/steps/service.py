"""Steps that transform raw traffic API responses into reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rivalgauge.functions.measures import truncate_to_integer
from rivalgauge.operators.payloads import (
    AUDIENCE,
    ENDPOINTS,
    VISITS,
    align_audience_with_visits,
    explode_entries,
    parse_valid_responses,
    get_tracked_responses,
)
from rivalgauge.periods import RunCalendar
from rivalgauge.plans.service import flatten_payloads
from rivalgauge.settings import RUN_DATE
from rivalgauge.sources.tables import Inputs, read_table


def flatten_visits(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flatten all stored visits responses to one row per entry."""
    entries = flatten_payloads(spark, inputs, [VISITS])
    return entries.drop("endpoint").withColumnRenamed("value", "visits")


def flatten_audience(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flatten all stored audience responses to one row per entry."""
    entries = flatten_payloads(spark, inputs, [AUDIENCE])
    return entries.drop("endpoint").withColumnRenamed("value", "audience")


def truncate_measure(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each audience estimate with the truncated integer value shown in reports."""
    return flatten_audience(spark, inputs).withColumn(
        "people", truncate_to_integer(col("audience"))
    )


def deduplicate_keep_last(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Deduplicate each valid response's entries by date, keeping the last occurrence."""
    return explode_entries(
        parse_valid_responses(read_table(spark, inputs, "api_responses")).distinct()
    )


def align_audience_visits(
    spark: SparkSession, inputs: Inputs, run_date: date = RUN_DATE
) -> DataFrame:
    """Align each tracked domain's audience and visits by date, before aggregation."""
    company_domains = read_table(spark, inputs, "company_domains")
    responses = read_table(spark, inputs, "api_responses")
    months = RunCalendar(run_date).recent_months
    return align_audience_with_visits(
        get_tracked_responses(company_domains, responses, months, ENDPOINTS)
    )
