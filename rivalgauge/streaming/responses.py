"""Streaming jobs over the traffic service's API responses."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    unix_micros,
    window,
)

from rivalgauge.functions.measures import or_zero
from rivalgauge.operators.filters import having
from rivalgauge.operators.groups import latest
from rivalgauge.operators.payloads import (
    AUDIENCE,
    ENDPOINTS,
    RESPONSE_ORDER,
    VISITS,
    get_tracked_domains,
    with_entries,
)
from rivalgauge.operators.series import sum_visits_by_company, monthly_sums
from rivalgauge.sources.folders import Folder, Location, resolve_output_folder
from rivalgauge.sources.tables import SCHEMAS, Inputs, read_stream, read_table
from rivalgauge.sources.upserts import UpsertTable, quarantine
from rivalgauge.streaming.runner import (
    aggregate_table,
    append_stream,
    run_foreach_batch,
    upsert_aggregate,
)

HTTP_OK = 200
HTTP_FIRST_ERROR = 400
HTTP_THROTTLED = 429

_REQUEST_KEY = ("domain", "start_month", "end_month")
_MONTHLY_VISITS_SCHEMA = """
    domain string, fetched_at timestamp_ltz, response_id bigint, month date, visits double"""
_HEALTH_SCHEMA = """
    hour_start timestamp_ltz, endpoint string, calls bigint, unanswered bigint, throttled bigint,
    http_errors bigint, failure_rate double"""
_HEALTH_KEY = ("hour_start", "endpoint")


def stream_company_traffic(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain monthly visits per company in `company_traffic`, using the latest revised values.

    The stream upserts the latest visits per domain and month and quarantines invalid responses.
    Company totals are recomputed after it finishes, so they also reflect domain list changes.
    """
    folder = resolve_output_folder(spark, output_dir) / "company_traffic"
    responses = read_stream(spark, inputs, "api_responses", files_per_batch)
    quarantine_table = quarantine(folder / "quarantine", SCHEMAS["api_responses"])
    visits_table = UpsertTable(
        folder / "domain_figures",
        _MONTHLY_VISITS_SCHEMA,
        lambda df: latest(df, ["domain", "month"], RESPONSE_ORDER),
    )

    def quarantine_invalid(batch: DataFrame) -> None:
        quarantine_table.upsert(batch.filter(~col("sound")).select(responses.columns))

    def upsert_visits(batch: DataFrame) -> None:
        response_key = ["domain", *RESPONSE_ORDER]
        valid_responses = (
            batch.filter("sound").select(*response_key, "entries").distinct()
        )
        entries = valid_responses.select(
            *response_key, inline("entries").alias("month", "visits")
        )
        visits_table.upsert(monthly_sums(entries, response_key, "visits"))

    parsed = with_entries(responses.filter(col("endpoint") != AUDIENCE), [VISITS])
    run_foreach_batch(parsed, folder, quarantine_invalid, upsert_visits)
    tracked_domains = get_tracked_domains(read_table(spark, inputs, "company_domains"))
    return (folder / "table").write_table(
        sum_visits_by_company(visits_table.read(), tracked_domains)
    )


def stream_response_pairs(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    minutes_apart: int = 10,
    files_per_batch: int | None = None,
    salts: int = 3,
) -> DataFrame:
    """Append matching audience and visits responses to `response_pairs` once both have arrived.

    Responses match if they share a request key and were fetched within `minutes_apart` minutes.
    Neither `minutes_apart` nor `salts` may change once the stream has a checkpoint.
    """
    responses = having(
        read_stream(spark, inputs, "api_responses", files_per_batch), "body"
    )
    successful = responses.filter(col("http_status") == HTTP_OK)
    audience, visits = (
        _deduplicate_responses(
            successful.filter(col("endpoint") == endpoint).select(
                *_REQUEST_KEY, *RESPONSE_ORDER
            )
        )
        for endpoint in (AUDIENCE, VISITS)
    )
    pairs = join_response_pairs(audience, visits, minutes_apart, salts)
    return append_stream(
        pairs, resolve_output_folder(spark, output_dir) / "response_pairs"
    )


def join_response_pairs(
    audience: DataFrame, visits: DataFrame, minutes_apart: int, salts: int
) -> DataFrame:
    """Join audience and visits responses for the same request within `minutes_apart` minutes.

    The join key includes a time bucket, so even a frequently requested domain is only compared
    with responses close in time. Each side gets one of `salts` salt values and is replicated for
    the other side's values, spreading a skewed bucket across `salts` squared tasks.
    """
    max_gap_micros = minutes_apart * 60_000_000
    fetched_micros = unix_micros("fetched_at")

    def time_bucket(offset_micros: int) -> Column:
        return floor((fetched_micros + offset_micros) / (2 * max_gap_micros + 1))

    def add_join_keys(
        responses: DataFrame, side: str, other_side: str, bucket: Column
    ) -> DataFrame:
        return (
            responses.withColumn("slot", bucket)
            .withColumn(f"{side}_salt", pmod(F.hash("response_id"), lit(salts)))
            .withColumn(f"{other_side}_salt", explode(sequence(lit(0), lit(salts - 1))))
            .withColumnsRenamed(
                {"response_id": f"{side}_id", "fetched_at": f"{side}_at"}
            )
        )

    fetch_times = [col(f"{endpoint}_at") for endpoint in ENDPOINTS]
    join_keys = [*_REQUEST_KEY, "slot", "audience_salt", "visits_salt"]
    return (
        add_join_keys(
            audience,
            AUDIENCE,
            VISITS,
            explode(
                sequence(time_bucket(-max_gap_micros), time_bucket(max_gap_micros))
            ),
        )
        .join(add_join_keys(visits, VISITS, AUDIENCE, time_bucket(0)), join_keys)
        .filter(
            F.abs(unix_micros(fetch_times[0]) - unix_micros(fetch_times[1]))
            <= max_gap_micros
        )
        .select(
            "audience_id",
            "visits_id",
            *_REQUEST_KEY,
            greatest(*fetch_times).alias("ready_at"),
        )
    )


def stream_fetch_health(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain call, failure and throttling metrics per endpoint and UTC hour in `fetch_health`.

    A call counts as failed if it has a null body or an error status. Duplicates are counted once.
    """
    status = or_zero("http_status")
    unanswered = col("unanswered")
    hourly_metrics = (
        read_stream(spark, inputs, "api_responses", files_per_batch)
        .select(
            *RESPONSE_ORDER,
            "endpoint",
            "http_status",
            isnull("body").alias("unanswered"),
        )
        .transform(_deduplicate_responses)
        .groupBy(
            window("fetched_at", "1 hour")["start"].alias("hour_start"), "endpoint"
        )
        .agg(
            count("*").alias("calls"),
            count_if(unanswered).alias("unanswered"),
            count_if(status == HTTP_THROTTLED).alias("throttled"),
            count_if(status >= HTTP_FIRST_ERROR).alias("http_errors"),
            avg((unanswered | (status >= HTTP_FIRST_ERROR)).cast("int")).alias(
                "failure_rate"
            ),
        )
    )
    output = resolve_output_folder(spark, output_dir)
    folder = output / "fetch_health"
    upsert_aggregate(
        hourly_metrics, aggregate_table(folder, _HEALTH_SCHEMA, _HEALTH_KEY), folder
    )
    return read_fetch_health(spark, output.path)


def read_fetch_health(spark: SparkSession, output_dir: Location) -> DataFrame:
    """Read the current output of `stream_fetch_health` without starting a stream or writing."""
    folder = Folder(spark, output_dir) / "fetch_health"
    return aggregate_table(folder, _HEALTH_SCHEMA, _HEALTH_KEY).read().drop("batch_id")


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate a stream of responses by `response_id`.

    Streaming `dropDuplicates` shuffles all duplicates of a key to one task, so each Arrow batch is
    deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["response_id"], return_index=True)
            yield batch.take(first_indices)

    return responses.mapInArrow(deduplicate_batches, responses.schema).dropDuplicates(
        ["response_id"]
    )
