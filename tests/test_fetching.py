"""Tests for resuming a fetch, backfilling selected months, and fetching in the monthly run."""

import json

import pytest
from rivalgauge.periods import MonthRange
from rivalgauge.plans.service import AUDIENCE_AND_VISITS, COMPANY_TRAFFIC
from tests.support import (
    assert_same_rows,
    at,
    collect_rows,
    shuffle_row_counts,
    write_tables,
)
from tests.test_service import audience, visits


@pytest.fixture
def calls(tmp_path):
    return tmp_path / "calls.txt"


@pytest.fixture
def service(calls):
    bodies = {
        "visits": visits(("2024-01-01", 10)),
        "audience": audience(("2024-01-01", 4)),
    }

    def fake_fetch(domain, endpoint, start_month, end_month):
        with calls.open("a") as log:
            log.write(f"{domain} {endpoint} {start_month} {end_month}\n")
        if domain == "down":
            raise OSError("no route")
        return 200, bodies[endpoint]

    return fake_fetch


@pytest.mark.parametrize("report", [COMPANY_TRAFFIC, AUDIENCE_AND_VISITS])
def test_backfill_shuffles_responses_once_and_keeps_skewed_company_distributed(
    spark, tables, monkeypatch, report
):
    months = MonthRange.parse("2024-01..2024-12")
    data_points = [(day.isoformat(), day.month) for day in months]
    bodies = {
        "visits": visits(*data_points),
        "audience": audience(*data_points, data_points[0]),
    }
    api_calls = [(f"d{i}", endpoint) for i in range(40) for endpoint in bodies]
    responses = [
        (i, domain, endpoint, "2024-01", "2024-12", at(), 200, bodies[endpoint])
        for i, (domain, endpoint) in enumerate(api_calls)
    ]
    failed = 99, "d3", "visits", "2024-01", "2024-12", at(1), 200, None
    small = [(f"c{i}", [f"d{i}", f"d{i}", None]) for i in range(5)]
    edge_cases = [
        (None, ["d1", "d2"]),
        ("empty", []),
        ("unknown", None),
        ("unanswered", ["x"]),
    ]
    large = "large", [f"d{i}" for i in range(40)]
    inputs = tables(
        api_responses=[*responses, *responses[:4], failed],
        company_domains=[*small, *edge_cases, large],
    )
    responses_df = report.answers(spark, inputs, months)
    expected = collect_rows(report.build(responses_df))

    colocated_df = report.by_company(months).build(responses_df)
    assert_same_rows(colocated_df.collect(), expected)
    assert len(shuffle_row_counts(colocated_df)) == 1
    assert report.by_company(months).build(responses_df.limit(0)).collect() == []

    monkeypatch.setattr("rivalgauge.plans.service.FIGURES_PER_TASK", 120)
    distributed_df = report.by_company(months).build(responses_df)
    assert_same_rows(distributed_df.collect(), expected)
    # Only the large company's monthly sums are shuffled; its 40 responses stay in their partitions.
    assert len(shuffle_row_counts(distributed_df)) == 3
    assert min(shuffle_row_counts(distributed_df)) <= 8
