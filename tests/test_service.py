"""Tests for traffic API calls and the reports and history built from the responses."""

import json
from datetime import date

import pytest

from rivalgauge.plans import service
from rivalgauge.plans.service_sql import TRAFFIC_HISTORY_MERGE
from tests.support import assert_matches_sql, at, csv_rows, collect_rows, stored

# Dummy credential for tests.
ACCESS_KEY = "made up/key"
GROWTH = "Unique Visit Growth from Last Month"


def visits(*entries):
    return json.dumps(
        {"visits": [{"date": day, "visits": value} for day, value in entries]}
    )


def audience(*entries):
    data = [
        {"date": d, "dedup_data": {"total_deduplicated_audience": v}}
        for d, v in entries
    ]
    return json.dumps({"data": data})


def make_response(response_id, domain, endpoint, body):
    return response_id, domain, endpoint, "2025-07", "2025-09", at(), 200, body


@pytest.fixture
def answers(tables):
    duplicate_date_body = visits(
        ("2025-07-01", 100), ("2025-7-1", 120), ("2025-09-01", 330)
    )
    return tables(
        company_domains=[("A", ["a", "broken", "never asked"])],
        api_responses=[
            make_response(1, "a", "visits", duplicate_date_body),
            make_response(
                2, "a", "audience", audience(("2025-07-01", 10.0), ("2025-08-01", 15.9))
            ),
            make_response(3, "broken", "visits", visits(("2025-07-01", 1000))),
            make_response(
                4, "broken", "visits", visits(("2025-07-01", 1000), ("2025-02-30", 1))
            ),
            make_response(5, "broken", "audience", "{}"),
        ],
    )


def test_company_traffic_sums_duplicate_dates_and_lists_rejected_domains(
    spark, answers, output
):
    report = service.company_traffic_report(spark, answers, output)
    assert sorted(collect_rows(report)) == [
        ("2025-07", "A", 220, 220, 0),
        ("2025-09", "A", 330, 330, 0.5),
    ]
    assert csv_rows(output / "key_brands" / "202510_company_traffic.csv") == (
        ["Month", "Company", "Total Visit", "Unique Visit", GROWTH],
        [
            ["2025-07", "A", "220.0", "220.0", "0.0"],
            ["2025-09", "A", "330.0", "330.0", "0.5"],
        ],
    )
    errors = stored(output / "errors" / "202510_company_traffic")
    reasons = {row["domain"]: row["reason"] for row in errors}
    assert reasons == {"broken": "bad_date", "never asked": "no_response"}


def test_audience_report_uses_last_visits_entry_per_date(spark, answers, output):
    report = service.audience_visits_report(spark, answers, output)
    assert sorted(collect_rows(report)) == [
        ("2025-07", "A", 10, 120, 0),
        ("2025-08", "A", 15.9, 0, pytest.approx(0.59)),
    ]
    header, _ = csv_rows(output / "key_brands" / "202510_audience_and_visits.csv")
    assert header == [
        "Month",
        "Company",
        "Deduplicated Audience",
        "Total Visits",
        GROWTH,
    ]


def test_domain_audience_is_truncated_to_integer(spark, answers, output):
    service.domain_audience_report(spark, answers, output)
    _, records = csv_rows(output / "key_brands" / "202510_dedup_audience.csv")
    assert sorted(records) == [
        ["A", "a", "01/07/2025", "10"],
        ["A", "a", "01/08/2025", "15"],
    ]


@pytest.mark.parametrize(
    "job", [service.company_traffic_report, service.audience_visits_report]
)
def test_month_without_responses_writes_header_only_report(spark, answers, output, job):
    assert job(spark, answers, output, date(2026, 1, 5)).isEmpty()
    [report_path] = (output / "key_brands").glob("202601_*")
    header, records = csv_rows(report_path)
    assert header[0] == "Month" and records == []


def test_error_table_preserves_raw_response_bodies(spark, answers, output):
    service.api_rejects(spark, answers, output)
    rows = stored(output / "errors" / "202510_missing_domains")
    errors = {row["response_id"]: row for row in rows}
    assert "2025-02-30" in errors[4]["body"] and errors[4]["attempts"] == 2
    assert errors[5]["body"] == "{}" and not errors[5]["rejected"]


def test_history_merge_is_idempotent_and_order_independent(spark, odd_rows, output):
    service.traffic_history_merge(spark, odd_rows, output, ["2025-10", "2025-08"])
    history = service.traffic_history_merge(
        spark, odd_rows, output, ["2025-10", "2025-09"]
    )
    assert_matches_sql(history, odd_rows, TRAFFIC_HISTORY_MERGE)
    assert_matches_sql(
        service.read_traffic_history(spark, output), odd_rows, TRAFFIC_HISTORY_MERGE
    )
    malformed_ids = {
        row["response_id"] for row in stored(output / "errors" / "broken_responses")
    }
    assert malformed_ids and not malformed_ids & {
        row.response_id for row in history.collect()
    }
