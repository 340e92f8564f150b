"""Example-based tests for the run calendar, market share, ratings and growth."""

import math
import random
from datetime import date

import pytest

from rivalgauge.periods import MonthRange, RunCalendar
from rivalgauge.plans import market, traffic
from rivalgauge.plans.steps.market import sort_by_measure
from rivalgauge.plans.steps.warehouse import sort_by_keys
from rivalgauge.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_duckdb,
    get_job_sql,
)


@pytest.mark.parametrize(
    ("run_date", "stamp", "window", "recent"),
    [
        (date(2025, 10, 15), "202510", "2023-09..2025-09", "2025-07..2025-09"),
        (date(2026, 1, 31), "202601", "2023-12..2025-12", "2025-10..2025-12"),
        (date(2024, 3, 1), "202403", "2022-02..2024-02", "2023-12..2024-02"),
    ],
)
def test_reporting_windows_end_in_previous_month(run_date, stamp, window, recent):
    calendar = RunCalendar(run_date)
    assert calendar.stamp == stamp
    assert calendar.trailing_window == MonthRange.parse(window)
    assert calendar.recent_months == MonthRange.parse(recent)
    assert len(list(calendar.trailing_window)) == 25


@pytest.mark.parametrize("text", ["2025-13", "2025-02..2025-01", "soon"])
def test_month_range_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        MonthRange.parse(text)


@pytest.fixture
def downloads(tables):
    rows = [
        ("X", "A", "Meta", "2024-09", 30),
        ("X", "B", "OTA", "2025-08-31", 30),
        ("X", "D", "Meta", "2025-01", 10),
        ("X", None, "OTA", "2025-01", 10),
        ("X", "E", "Retail", "2025-01", 900),
        ("X", "E", "Meta", "2025-09", 900),
        ("Y", "A", "Meta", "2025-01", 29),
        ("Y", "B", "Meta", "2025-01", 171),
        ("Z", "A", "Meta", "2025-01", None),
        ("Z", "B", "Meta", "2025-01", 0),
    ]
    return tables(app_downloads=rows)


def test_market_share_rounds_half_up_after_division_and_breaks_ties_by_name(
    spark, downloads
):
    expected = [
        ("X", "A", 30, 38, 1),
        ("X", "B", 30, 38, 2),
        ("X", "D", 10, 13, 3),
        ("X", None, 10, 13, 4),
        ("Y", "B", 171, 86, 1),
        ("Y", "A", 29, 14, 2),
        ("Z", "B", 0, None, 1),
        ("Z", "A", None, None, 2),
    ]
    assert_same_rows(market.market_share_report(spark, downloads), expected)


def test_benchmark_filters_by_company_countries_types_and_months(spark, downloads):
    months = MonthRange.parse("2025-01..2025-09")
    benchmark = market.focal_company_benchmark(
        spark, downloads, "D", ["X", "Y"], ["Meta"], months
    )
    assert collect_rows(benchmark) == [("X", "D", 10, 1, 2)]


def test_job_accepts_dataframe_inputs(spark, odd_rows):
    input_dfs = {
        "app_downloads": read_table(spark, odd_rows, "app_downloads").repartition(5)
    }
    report = market.market_share_report(spark, input_dfs)
    assert_matches_sql(report, odd_rows, get_job_sql(market.market_share_report))


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (sort_by_measure, ["tt", "company", "country"]),
        (sort_by_keys, ["date", "brand", "rating"]),
    ],
)
def test_sort_order_matches_sql(spark, odd_rows, job, keys):
    actual = job(spark, odd_rows).toArrow()
    expected = run_duckdb(odd_rows, get_job_sql(job))
    assert collect_rows(actual.select(keys)) == collect_rows(expected.select(keys))


def test_growth_skips_missing_months_and_is_infinite_after_zero(spark, tables):
    visits = {1: 0, 2: None, 3: 5, 5: 10, 6: 0, 7: -1}
    rows = [
        (date(2025, month, 9), None, "A", "a", "X", count)
        for month, count in visits.items()
    ]
    result = traffic.month_over_month_growth(spark, tables(traffic_data=rows))
    growth = [row.growth for row in result.orderBy("month").collect()]
    assert growth == [0, 0, math.inf, 1, -1, -math.inf]


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_of_shared_domains_forms_one_connected_component(
    spark, tables, shuffled
):
    names = [f"c{i:03}" for i in range(70)]
    if shuffled:
        random.Random(3).shuffle(names)
    rows = [(name, [f"d{i}", f"d{i + 1}"]) for i, name in enumerate(names)]
    groups = traffic.company_groups(
        spark, tables(company_domains=[*rows, ("alone", [None])])
    )
    expected = [(name, "c000", 70, 71, 69) for name in names] + [
        ("alone", "alone", 1, 0, 0)
    ]
    assert_same_rows(groups, expected)
