"""Tests that streaming output is independent of arrival order, batching and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from rivalgauge.streaming import catalogs, responses, warehouse
from tests.support import (
    arrow_table,
    assert_matches_sql,
    at,
    input_rows,
    collect_rows,
    session_settings,
    get_job_sql,
    stored,
)

STREAMS = [
    (warehouse.stream_ratings_export, "app_ratings"),
    (warehouse.stream_latest_ratings, "app_ratings"),
    (warehouse.stream_market_share, "app_downloads"),
    (responses.stream_company_traffic, "api_responses"),
    (responses.stream_response_pairs, "api_responses"),
    (responses.stream_fetch_health, "api_responses"),
    (catalogs.stream_catalog_mirror, "catalog_files"),
]
READERS = {
    warehouse.stream_latest_ratings: warehouse.read_latest_ratings,
    warehouse.stream_market_share: warehouse.read_market_share,
    responses.stream_fetch_health: responses.read_fetch_health,
    catalogs.stream_catalog_mirror: catalogs.read_catalog_mirror,
}


def append_input_file(input_dir, table, rows):
    """Append rows to an input table as a new Parquet file."""
    path = input_dir / f"{table}.parquet"
    path.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(table, rows), path / f"{len(list(path.iterdir()))}.parquet"
    )


def delete_last_commit(output):
    """Simulate a crash after a micro-batch is written but before its checkpoint commit."""
    last_commit = max(
        output.glob("*/progress/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


@pytest.mark.parametrize(("job", "table"), STREAMS)
def test_output_is_invariant_to_order_batching_replay(
    spark, odd_rows, tables, output, job, table
):
    inputs = tables(company_domains=input_rows(odd_rows, "company_domains"))
    rows = input_rows(odd_rows, table)
    random.Random(1).shuffle(rows)
    append_input_file(inputs, table, rows[0::3])
    append_input_file(inputs, table, rows[1::3])
    assert_matches_sql(
        job(spark, inputs, output, files_per_batch=1), inputs, get_job_sql(job)
    )
    delete_last_commit(output)
    append_input_file(inputs, table, rows[2::3])
    assert_matches_sql(
        job(spark, inputs, output, files_per_batch=1), odd_rows, get_job_sql(job)
    )
    if job in READERS:
        files = set(output.rglob("table/**/*"))
        assert_matches_sql(READERS[job](spark, output), odd_rows, get_job_sql(job))
        assert set(output.rglob("table/**/*")) == files


def test_stream_join_state_row_tracking_is_opt_in_and_can_change_on_restart(
    spark, tables, output, monkeypatch
):
    inputs = tables()
    original_stop = StreamingQuery.stop
    state_sizes = []

    def record_state_size_and_stop(query):
        state_sizes.append(
            sum(state.numRowsTotal for state in query.lastProgress.stateOperators)
        )
        original_stop(query)

    def response(response_id, domain, endpoint, body=""):
        return (
            response_id,
            domain,
            endpoint,
            "2025-07",
            "2025-09",
            at(response_id),
            200,
            body,
        )

    def run_join(*rows):
        append_input_file(inputs, "api_responses", rows)
        pairs = responses.stream_response_pairs(spark, inputs, output)
        return sorted(collect_rows(pairs.select("audience_id", "visits_id")))

    monkeypatch.setattr(StreamingQuery, "stop", record_state_size_and_stop)
    first = (
        response(1, "a", "audience"),
        response(2, "a", "visits"),
        response(3, None, "audience"),
    )
    second = (
        response(4, "a", "visits"),
        response(5, None, "visits"),
        response(6, "a", "visits", None),
    )
    tracking_conf = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    with session_settings(spark, tracking_conf):
        assert run_join(*first, *first) == [(1, 2)]
    assert run_join(*first, *second, *second) == [(1, 2), (1, 4)]
    assert [count > 0 for count in state_sizes] == [True, False]


def test_emptied_catalog_ignores_late_arriving_snapshot(spark, tables, output):
    inputs = tables()

    def ingest_snapshot(copy_id, minutes, body):
        append_input_file(inputs, "catalog_files", [(copy_id, 1, at(minutes), body)])
        mirror = catalogs.stream_catalog_mirror(spark, inputs, output)
        return sorted(collect_rows(mirror.select("dataset_key", "caption")))

    assert ingest_snapshot(1, 1, '{"p": {"a": {}, "b": {}}}') == [
        ("a", None),
        ("b", None),
    ]
    assert ingest_snapshot(2, 2, '{"p": {"a": {"caption": "x"}, "c": {}}}') == [
        ("a", "x"),
        ("c", None),
    ]
    assert ingest_snapshot(3, 9, '{"p": {"cut') == [("a", "x"), ("c", None)]
    assert ingest_snapshot(4, 5, "{}") == []
    assert ingest_snapshot(5, 4, '{"p": {"late": {}}}') == []
    assert [
        row["copy_id"] for row in stored(output / "catalog_mirror" / "quarantine")
    ] == [3]
    assert len(list((output / "catalog_mirror" / "quarantine").glob("0*"))) == 1


def test_stream_quarantines_malformed_responses_and_restores_session_config(
    spark, tables, output
):
    bodies = [
        '{"visits": [{"date": "2025-07-09", "visits": 2}]}',
        '{"visits": [{"date": "soon"}]}',
    ]
    request = "a", "visits", "2025-07", "2025-09"
    response_rows = [(i, *request, at(i), 200, body) for i, body in enumerate(bodies)]
    inputs = tables(api_responses=response_rows, company_domains=[("A", ["a"])])
    original_conf = spark.conf.getAll
    result = responses.stream_company_traffic(spark, inputs, output)
    assert collect_rows(result.select("company", "visits")) == [("A", 2)]
    assert [
        row["body"] for row in stored(output / "company_traffic" / "quarantine")
    ] == bodies[1:]
    assert spark.conf.getAll == original_conf
