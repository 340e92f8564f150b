"""Parse and validate traffic service responses, and attribute them to companies."""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    forall,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from rivalgauge.functions.arrays import deduplicate_by_key, let, evaluate_once
from rivalgauge.functions.dates import parse_iso_date
from rivalgauge.functions.json_text import parse_strict_json
from rivalgauge.functions.measures import or_zero
from rivalgauge.operators.filters import having
from rivalgauge.operators.groups import join_summary, latest
from rivalgauge.periods import MonthRange

VISITS, AUDIENCE = "visits", "audience"
ENDPOINTS = (VISITS, AUDIENCE)

RESPONSE_ORDER = ("fetched_at", "response_id")
METRIC_KEY = ("domain", "endpoint", "entry_date")

NO_DATA = "no_data"


class _PayloadSchema(NamedTuple):
    """The name of a payload's array of dated entries, and the type and path of their metric."""

    array: str
    figure_type: str
    figure_path: tuple[str, ...]


_PAYLOAD_SCHEMAS = {
    VISITS: _PayloadSchema("visits", "visits: double", ("visits",)),
    AUDIENCE: _PayloadSchema(
        "data",
        "dedup_data: struct<total_deduplicated_audience: double>",
        ("dedup_data", "total_deduplicated_audience"),
    ),
}


def parse_entries(body: Column, endpoint: str) -> Column:
    """Parse a body into ordered `(entry_date, value)` entries; missing or invalid fields are null.

    Returns null if the body is not a JSON object matching the endpoint's schema, and an empty
    array if the entries array is missing.
    """
    schema = _PAYLOAD_SCHEMAS[endpoint]

    def parse_entry(entry: Column) -> Column:
        value = entry
        for field_name in schema.figure_path:
            value = value[field_name]
        return struct(
            parse_iso_date(entry["date"]).alias("entry_date"), value.alias("value")
        )

    def extract_entries(payload: Column) -> Column:
        raw_entries = coalesce(payload[schema.array], F.array())
        return when(payload.isNotNull(), transform(raw_entries, parse_entry))

    body_type = (
        f"struct<{schema.array}: array<struct<date: string, {schema.figure_type}>>>"
    )
    return let(parse_strict_json(body, body_type), extract_entries)


def is_valid_payload(entries: Column) -> Column:
    """Check that a body matched its schema and every entry has a valid date. Never null."""
    return entries.isNotNull() & forall(
        entries, lambda entry: entry["entry_date"].isNotNull()
    )


def deduplicate_by_date(entries: Column) -> Column:
    """Deduplicate entries by date, keeping the last value for each."""
    return deduplicate_by_key(entries, "entry_date")


def with_entries(
    responses_df: DataFrame, endpoints: Sequence[str] = ENDPOINTS
) -> DataFrame:
    """Add the parsed `entries` and the validity flag `sound`, which is false outside `endpoints`."""
    entries_by_endpoint = [
        when(col("endpoint") == endpoint, parse_entries(col("body"), endpoint))
        for endpoint in endpoints
    ]
    parsed_df = responses_df.withColumn(
        "entries", evaluate_once(coalesce(*entries_by_endpoint))
    )
    return parsed_df.withColumn("sound", is_valid_payload(col("entries")))


def parse_valid_responses(
    responses_df: DataFrame, endpoints: Sequence[str] = ENDPOINTS
) -> DataFrame:
    """Return the valid responses from `endpoints`, with parsed `entries` in place of the body."""
    filtered_df = responses_df.filter(col("endpoint").isin(list(endpoints)))
    valid_df = with_entries(filtered_df, endpoints).filter("sound")
    return valid_df.select("domain", "endpoint", *RESPONSE_ORDER, "entries")


def explode_entries(valid_df: DataFrame) -> DataFrame:
    """Explode each valid response into one row per `entry_date`, keeping that date's last `value`."""
    entries = inline(deduplicate_by_date(col("entries")))
    return valid_df.select("domain", "endpoint", entries, "response_id", "fetched_at")


def newest_figures(figures: DataFrame) -> DataFrame:
    """Return the most recently fetched value for each domain, endpoint and date."""
    return latest(figures, METRIC_KEY, RESPONSE_ORDER)


def latest_response(endpoint: str, column: str) -> Column:
    """Aggregate to the fetch time, ID and `column` of the latest response from `endpoint`."""
    return F.max(when(col("endpoint") == endpoint, struct(*RESPONSE_ORDER, column)))


def filter_by_request_months(responses_df: DataFrame, months: MonthRange) -> DataFrame:
    """Keep responses whose requested range exactly matches `months`."""
    start, end = months.formatted("%Y-%m")
    return responses_df.filter(
        (col("start_month") == start) & (col("end_month") == end)
    )


def get_tracked_domains(company_domains_df: DataFrame) -> DataFrame:
    """Return the distinct `company` and `domain` pairs that the user tracks."""
    pairs_df = company_domains_df.select("company", explode("domains").alias("domain"))
    return having(pairs_df, "domain").distinct()


def get_tracked_responses(
    company_domains_df: DataFrame,
    responses_df: DataFrame,
    months: MonthRange,
    endpoints: Sequence[str],
) -> DataFrame:
    """Return each endpoint's latest response for `months`, in one row per company and domain.

    Each response is a struct named after its endpoint, with `response_id`, `entries` and, if it is
    unusable, the `reason` and raw `body`. Only the latest response for a tracked domain is parsed,
    and only once, regardless of how many companies share the domain.
    """
    tracked_domains_df = get_tracked_domains(company_domains_df)
    latest_responses_df = (
        filter_by_request_months(responses_df, months)
        .filter(col("endpoint").isin(list(endpoints)))
        .groupBy("domain")
        .agg(
            *(
                latest_response(endpoint, "body").alias(endpoint)
                for endpoint in endpoints
            )
        )
        .join(tracked_domains_df, "domain", "left_semi")
        .select(
            "domain",
            *(_validate_response(endpoint).alias(endpoint) for endpoint in endpoints),
        )
    )
    return join_summary(tracked_domains_df, latest_responses_df, ["domain"], "left")


@cache
def _validate_response(endpoint: str) -> Column:
    """Validate the response in the column named by `endpoint`. Cached as the expression is large."""
    response = col(endpoint)

    def validate_entries(entries: Column) -> Column:
        reason = (
            when(response["body"].isNull(), "fetch_failed")
            .when(entries.isNull(), "bad_json")
            .when(~is_valid_payload(entries), "bad_date")
            .when(size(entries) == 0, NO_DATA)
        )
        return struct(
            response["response_id"].alias("response_id"),
            when(is_valid_payload(entries), entries).alias("entries"),
            reason.alias("reason"),
            when(reason.isNotNull(), response["body"]).alias("body"),
        )

    return when(
        response.isNotNull(),
        let(parse_entries(response["body"], endpoint), validate_entries),
    )


def filter_usable_responses(responses_df: DataFrame) -> DataFrame:
    """Keep responses that reports can use: those that are valid and have at least one entry."""
    endpoint = col("endpoint")
    response = struct("response_id", "body")
    response_by_endpoint = {
        name: when(endpoint == name, response) for name in ENDPOINTS
    }
    entries = coalesce(*map(_validate_response, ENDPOINTS))["entries"]
    validated_df = responses_df.withColumns(response_by_endpoint).withColumn(
        "entries", evaluate_once(entries)
    )
    return validated_df.filter(array_size("entries") > 0).select(responses_df.columns)


def find_missing_responses(
    tracked_responses_df: DataFrame, endpoints: Sequence[str]
) -> DataFrame:
    """Return one row per company, domain and endpoint with no usable response, with the reason.

    `rejected` is true unless the response was valid but empty.
    """

    def build_status(endpoint: str) -> Column:
        response = col(endpoint)
        return struct(
            lit(endpoint).alias("endpoint"),
            when(response.isNull(), "no_response")
            .otherwise(response["reason"])
            .alias("reason"),
            response["response_id"].alias("response_id"),
            response["body"].alias("body"),
        )

    statuses_df = tracked_responses_df.select(
        "company", "domain", inline(F.array(*map(build_status, endpoints)))
    )
    return having(statuses_df, "reason").withColumn(
        "rejected", col("reason") != NO_DATA
    )


def get_valid_entries(tracked_responses_df: DataFrame, endpoint: str) -> DataFrame:
    """Return one row per company, domain and entry of a valid response; `value` defaults to 0."""
    entries_df = tracked_responses_df.select(
        "company", "domain", inline(col(endpoint)["entries"])
    )
    return entries_df.withColumn("value", or_zero("value"))


def align_audience_with_visits(tracked_responses_df: DataFrame) -> DataFrame:
    """Pair each `audience` value with the `visits` for the same date, defaulting to 0.

    Only domains with valid responses from both endpoints are included. Both responses are in the
    same row, so dates are matched without a join.
    """
    audience = col(AUDIENCE)["entries"]
    visits = col(VISITS)["entries"]
    deduplicated_df = tracked_responses_df.filter(
        audience.isNotNull() & visits.isNotNull()
    ).select(
        "company",
        "domain",
        deduplicate_by_date(audience).alias("audience"),
        map_from_entries(deduplicate_by_date(visits)).alias("visits"),
    )
    return deduplicated_df.select(
        "company", "domain", "visits", inline("audience")
    ).select(
        "company",
        "domain",
        "entry_date",
        or_zero("value").alias("audience"),
        or_zero(try_element_at("visits", "entry_date")).alias("visits"),
    )
