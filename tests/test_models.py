"""Tests that estimates stay within error bounds and models beat baselines on held-out data."""

import math
import os
import zlib
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, replace, when

from rivalgauge.models.audience import audience_estimate
from rivalgauge.models.company_types import company_type_prediction
from rivalgauge.models.forecast import traffic_forecast
from rivalgauge.models.peers import seasonal_peer_groups
from rivalgauge.models.strength import competitor_strength
from rivalgauge.periods import MonthRange
from rivalgauge.plans.market_sql import DATED_DOWNLOADS
from rivalgauge.plans.service_sql import TRAFFIC_HISTORY_MERGE
from rivalgauge.plans.steps.warehouse_sql import MONTHLY_ROLLUP
from rivalgauge.plans.summaries import approx_download_quantiles, approx_rated_apps
from rivalgauge.settings import COMPANY_TYPES
from rivalgauge.sources.tables import read_table
from tests.support import assert_same_rows, input_rows, collect_rows, run_duckdb, stored

YEAR = list(MonthRange.parse("2024-10..2025-09"))


@pytest.fixture(params=["large", "odd"])
def inputs(request, odd_rows):
    """Return either a dataset with enough companies to measure accuracy or the edge-case one."""
    return (
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"
        if request.param == "large"
        else odd_rows
    )


def median_log_error(predictions, actuals):
    return np.median(
        [abs(math.log(p / a)) for p, a in zip(predictions, actuals) if a is not None]
    )


def positive_months(inputs):
    """Return each company's visits by month, keeping only positive totals."""
    visits_by_company = {}
    for company, month, visits in collect_rows(run_duckdb(inputs, MONTHLY_ROLLUP)):
        if visits > 0:
            visits_by_company.setdefault(company, {})[month] = visits
    return visits_by_company


def dated_downloads(inputs):
    return run_duckdb(inputs, f"WITH {DATED_DOWNLOADS} FROM dated").to_pylist()


def assert_least_squares_strength(spark, inputs):
    totals = Counter()
    for row in dated_downloads(inputs):
        in_range = date(2024, 9, 1) <= row["month"] <= date(2025, 8, 1)
        if in_range and None not in (row["company"], row["country"], row["downloads"]):
            totals[row["company"], row["country"]] += row["downloads"]
    totals = +totals
    levels = sorted({(factor, pair[factor]) for pair in totals for factor in (0, 1)})
    index = {level: i for i, level in enumerate(levels)}
    lhs = np.diag([float(factor == 0) for factor, _ in levels])
    rhs = np.zeros(len(levels))
    countries, downloads = Counter(), Counter()
    for (company, country), total in totals.items():
        pair_indices = [index[0, company], index[1, country]]
        lhs[np.ix_(pair_indices, pair_indices)] += 1
        rhs[pair_indices] += math.log(total)
        countries[company] += 1
        downloads[company] += total
    effects = np.linalg.solve(lhs, rhs)
    expected = [
        (c, countries[c], downloads[c], math.exp(effects[index[0, c]]))
        for c in countries
    ]
    assert_same_rows(competitor_strength(spark, inputs), expected)


def test_strength_matches_exact_penalised_least_squares_fit(spark, inputs):
    assert_least_squares_strength(spark, inputs)


@pytest.mark.parametrize(
    "pairs",
    [
        [("X", "A", 5)],
        [("X", "A", 1), ("Y", "B", 1)],
        [("X", "A", 4), ("X", "B", 16)],
        [("X", "A", 4), ("X", "B", 9), ("Y", "C", 700), ("Z", "C", 2), ("Z", "D", 3)],
    ],
)
def test_strength_in_small_and_disconnected_markets(spark, tables, pairs):
    rows = [
        (country, company, None, "2025-01", count) for country, company, count in pairs
    ]
    assert_least_squares_strength(spark, tables(app_downloads=rows))


def test_forecast_beats_last_value_baseline(spark, inputs):
    cutoff = date(2025, 6, 1)
    forecast_months = YEAR[-3:]
    expected = [
        (company, month, visits[cutoff], visits.get(month))
        for company, visits in positive_months(inputs).items()
        if cutoff in visits and sum(month <= cutoff for month in visits) >= 24
        for month in forecast_months
    ]
    rows = collect_rows(traffic_forecast(spark, inputs))
    assert_same_rows([row[:-1] for row in rows], expected)
    _, _, last_known, actual, forecast = zip(*rows)
    assert all(0 < value < math.inf for value in forecast)
    if len(rows) >= 100:
        assert median_log_error(forecast, actual) <= 0.6 * median_log_error(
            last_known, actual
        )


def test_future_months_do_not_leak_into_forecast(spark, sample):
    traffic_df = read_table(spark, sample, "traffic_data")
    history = {"traffic_data": traffic_df.filter("month < '2025-07-01'").repartition(3)}
    masked_df, full_df = (
        traffic_forecast(spark, src).drop("actual") for src in (history, sample)
    )
    assert sorted(collect_rows(masked_df)) == sorted(collect_rows(full_df))


def test_audience_estimate_beats_global_ratio_baseline(spark, inputs):
    history = collect_rows(run_duckdb(inputs, TRAFFIC_HISTORY_MERGE))
    metrics = {
        (domain, day, name): value
        for domain, name, day, value, *_ in history
        if value > 0
    }
    observations = [
        (domain, day, value, metrics.get((domain, day, "audience")))
        for (domain, day, name), value in metrics.items()
        if name == "visits"
    ]
    train_rows = [row for row in observations if row[1] < date(2025, 9, 1) and row[3]]
    ratio = sum(row[3] for row in train_rows) / sum(row[2] for row in train_rows)
    rows = collect_rows(audience_estimate(spark, inputs))
    test_rows = [row for row in observations if row[1] >= date(2025, 9, 1)]
    assert_same_rows([row[:-1] for row in rows], test_rows)
    _, _, visits, actual, estimate = zip(*rows)
    assert all(0 < value < math.inf for value in estimate)
    if len(rows) >= 100:
        baseline = [count * ratio for count in visits]
        assert median_log_error(estimate, actual) <= 0.5 * median_log_error(
            baseline, actual
        )


def test_future_audience_data_does_not_leak_into_estimate(spark, sample):
    shifted_body = replace("body", lit('"2025-09-'), lit('"2031-09-'))
    body = when(col("endpoint") == "audience", shifted_body).otherwise(col("body"))
    masked = {
        "api_responses": read_table(spark, sample, "api_responses").withColumn(
            "body", body
        )
    }
    masked_df, full_df = (
        audience_estimate(spark, src).drop("actual") for src in (masked, sample)
    )
    assert sorted(collect_rows(masked_df)) == sorted(collect_rows(full_df))


def test_company_type_prediction_beats_majority_class_baseline(spark, inputs):
    type_counts = {}
    for row in input_rows(inputs, "traffic_data"):
        type_counts.setdefault(row["company"], Counter())[row["company_type"]] += 1
    expected = []
    for company, counts in type_counts.items():
        if company is not None and counts.total() >= 12:
            known_type = max(
                filter(counts.get, COMPANY_TYPES), key=counts.get, default=None
            )
            split = "train" if zlib.crc32(company.encode()) % 5 else "test"
            expected.append(
                (company, known_type, split if known_type else "unlabelled")
            )
    rows = collect_rows(company_type_prediction(spark, inputs))
    assert_same_rows([row[:-1] for row in rows], expected)
    assert {row[-1] for row in rows} <= set(COMPANY_TYPES)
    test_rows = [row for row in rows if row[2] == "test"]
    if len(test_rows) >= 50:
        [(majority_class, _)] = Counter(
            row[1] for row in rows if row[2] == "train"
        ).most_common(1)
        gain = np.mean(
            [(row[1] == row[3]) - (row[1] == majority_class) for row in test_rows]
        )
        assert gain >= 0.35


def test_held_out_labels_do_not_leak_into_predictions(spark, sample):
    masked_type = when(crc32("company") % 5 != 0, col("company_type"))
    traffic_df = read_table(spark, sample, "traffic_data").withColumn(
        "company_type", masked_type
    )
    masked_df = company_type_prediction(spark, {"traffic_data": traffic_df})
    full_df = company_type_prediction(spark, sample)
    assert_same_rows(
        masked_df.drop("known_type", "role"), full_df.drop("known_type", "role")
    )


@pytest.mark.parametrize("types", [[None], ["Hotel"], ["Hotel", "Retail"]])
def test_company_type_is_predicted_with_degenerate_training_data(spark, tables, types):
    rows = [(None, label, f"{label} {i}") for label in types for i in range(3)] * 12
    result_df = company_type_prediction(spark, tables(traffic_data=rows))
    predicted = {row.predicted_type for row in result_df.collect()}
    assert predicted and predicted <= set(COMPANY_TYPES if types == [None] else types)


def assert_valid_peer_groups(spark, inputs):
    visits = {
        company: np.array([monthly_visits[month] for month in YEAR])
        for company, monthly_visits in positive_months(inputs).items()
        if monthly_visits.keys() >= set(YEAR)
    }
    rows = collect_rows(seasonal_peer_groups(spark, inputs))
    expected = [
        (name, int(totals.sum()), YEAR[totals.argmax()])
        for name, totals in visits.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    profiles = np.array([visits[row[0]] / row[1] for row in rows])
    groups = np.array([row[3] for row in rows])
    distances = np.array([row[4] for row in rows])
    centroids = {group: profiles[groups == group].mean(axis=0) for group in set(groups)}
    assert set(centroids) <= {1, 2, 3, 4} and len(centroids) == min(
        4, len(np.unique(profiles, axis=0))
    )
    assert np.allclose(
        distances, np.linalg.norm(profiles - [centroids[g] for g in groups], axis=1)
    )
    min_distances = np.min(
        [np.linalg.norm(profiles - c, axis=1) for c in centroids.values()], axis=0
    )
    assert np.mean(distances <= min_distances + 1e-9) >= 0.99
    assert (distances**2).sum() <= 0.8 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum() + 1e-18
    return rows


def test_peer_groups_are_compact_and_independent_of_partitioning(spark, inputs):
    rows = assert_valid_peer_groups(spark, inputs)
    repartitioned = {
        "traffic_data": read_table(spark, inputs, "traffic_data").repartition(7)
    }
    assert_same_rows(seasonal_peer_groups(spark, repartitioned), rows)


@pytest.mark.parametrize(
    "peaks", [[20], [20, 20, 30], [20, 21, 22, 23], [20] * 9 + [21, 90, 91]]
)
def test_all_groups_are_used_when_companies_peak_in_same_month(spark, tables, peaks):
    rows = [
        (month, None, f"c{i}", None, None, peak if month == YEAR[0] else 10)
        for i, peak in enumerate(peaks)
        for month in YEAR
    ]
    assert_valid_peer_groups(spark, tables(traffic_data=rows))


def test_outliers_that_dominate_seasonality_form_separate_groups(spark, tables):
    seasonal_peaks = [{3 * (i % 4): 130} for i in range(1600)]
    spikes = [{month: 10**7} for month in (1, 4, 7)]
    rows = [
        (month, None, f"c{i}", None, None, peaks.get(month_index, 100))
        for i, peaks in enumerate(seasonal_peaks + spikes * 2)
        for month_index, month in enumerate(YEAR)
    ]
    assert_valid_peer_groups(spark, tables(traffic_data=rows))


def assert_close_app_counts(result, inputs):
    apps, row_counts = {}, Counter()
    for row in input_rows(inputs, "app_ratings"):
        if None not in (row["date"], row["store"], row["app_id"], row["country_code"]):
            key = row["country_code"], row["date"].replace(day=1)
            apps.setdefault(key, set()).add((row["store"], row["app_id"]))
            row_counts[key] += 1
    assert {row[:2]: row[2] for row in result} == row_counts
    for country, month, _, *estimates in result:
        for estimate, window_months in zip(estimates, (1, 3)):
            app_sets = (
                apps.get((country, m), ())
                for m in MonthRange.ending(month, window_months)
            )
            assert estimate == pytest.approx(len(set().union(*app_sets)), rel=0.04)


def test_rated_apps_are_counted_from_stored_sketches(spark, odd_rows, output):
    result = collect_rows(approx_rated_apps(spark, odd_rows, output))
    assert_close_app_counts(result, odd_rows)
    assert len(stored(output / "rated_app_sketches")) == len(result)


def test_high_cardinality_sketches_are_accurate_and_ignore_duplicates_and_order(
    spark, tables
):
    inputs = tables(
        app_ratings=[(YEAR[n % 4], "s", str(n % 99_991), "X") for n in range(200_000)]
    )
    baseline = collect_rows(approx_rated_apps(spark, inputs))
    assert_close_app_counts(baseline, inputs)
    df = read_table(spark, inputs, "app_ratings")
    result_df = approx_rated_apps(spark, {"app_ratings": df.union(df).repartition(5)})
    assert_same_rows(
        result_df.drop("row_count"), [(*row[:2], *row[3:]) for row in baseline]
    )


@pytest.mark.parametrize("large_group", [False, True])
def test_approx_quantiles_are_within_rank_error(spark, odd_rows, tables, large_group):
    large_group_rows = [
        ("X", None, None, "2025-01", i * 7919 % 60_013) for i in range(60_000)
    ]
    inputs = tables(app_downloads=large_group_rows) if large_group else odd_rows
    groups = {}
    for row in dated_downloads(inputs):
        if (
            row["country"] is not None
            and row["downloads"] is not None
            and row["downloads"] >= 0
        ):
            groups.setdefault((row["country"], row["month"]), []).append(
                row["downloads"]
            )
    rows = collect_rows(approx_download_quantiles(spark, inputs))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for country, month, size, *quantiles in rows:
        values = sorted(groups[country, month])
        for value, prob in zip(quantiles, (0.5, 0.9, 0.99)):
            min_rank = math.floor((prob - 0.005) * size)
            max_rank = math.ceil((prob + 0.005) * size)
            assert value in values[max(min_rank, 1) - 1 : max_rank]
