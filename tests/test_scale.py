"""Scalability tests for query plans and partition balance on large, skewed tables."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when

from rivalgauge.jobs import discover_jobs
from rivalgauge.operators.groups import global_sort, with_rank, with_total
from rivalgauge.operators.payloads import get_tracked_responses
from rivalgauge.periods import RunCalendar
from rivalgauge.plans import quality
from rivalgauge.settings import RUN_DATE
from rivalgauge.sources.tables import read_table
from rivalgauge.streaming.responses import join_response_pairs
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    session_settings,
    get_job_sql,
)

JOBS = discover_jobs()
CALENDAR = RunCalendar(RUN_DATE)

# Make Spark plan small test inputs the way it would plan terabytes on a cluster.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def final_plan(spark, capsys):
    """Provide a function that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def get_final_plan(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.collect()
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half the rows share one hot key and the same `figure` value."""
    is_hot = col("id") % 2 == 0
    key = when(is_hot, -1).when(col("id") % 7 > 0, col("id") % 101)
    measure = when(is_hot, 1).otherwise(col("id") % 13)
    return spark.range(60_000, numPartitions=12).withColumns(
        {"key": key, "figure": measure}
    )


def largest_task_share(df):
    partition_sizes = df.rdd.mapPartitions(
        lambda rows: [sum(1 for _ in rows)]
    ).collect()
    return max(partition_sizes) / sum(partition_sizes)


def test_with_rank_is_exact_and_spreads_hot_key_across_partitions(spark, skewed):
    order = [desc("figure"), "id"]
    window = Window.partitionBy("key")
    total = F.sum("figure").over(window)
    rank = row_number().over(window.orderBy(order))
    expected = skewed.select("*", total, rank)
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        ranked = with_rank(skewed, ["key"], order, total_of="figure")
        assert largest_task_share(ranked) < 0.3
        assert_same_rows(ranked, expected)


def test_with_total_spreads_hot_key_across_partitions(spark, skewed):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        assert largest_task_share(with_total(skewed, ["key"], "figure", "total")) < 0.15


def test_salted_join_spreads_hot_domain_across_partitions(spark):
    request = {name: lit("a") for name in ("domain", "start_month", "end_month")}
    burst = (
        spark.range(90)
        .toDF("response_id")
        .withColumns(request | {"fetched_at": lit(at())})
    )
    # Disable AQE to mimic streaming, where it is not available to mitigate skew.
    with session_settings(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        pairs = join_response_pairs(burst, burst, minutes_apart=10, salts=3)
        assert pairs.count() == pairs.distinct().count() == 90 * 90
        assert largest_task_share(pairs) < 0.4


def test_focal_company_is_ranked_without_global_sort(spark, sample, final_plan):
    plan = final_plan(JOBS["focal_company_benchmark"](spark, sample))
    assert "EqualTo(company,Ozzilume)" in plan
    assert "rangepartitioning" not in plan and "ExistingRDD" not in plan


def test_tracked_domain_filter_runs_before_json_parsing(spark, sample, final_plan):
    tables = (
        read_table(spark, sample, name) for name in ("company_domains", "api_responses")
    )
    plan = final_plan(
        get_tracked_responses(*tables, CALENDAR.recent_months, ["visits"])
    )
    assert plan.rindex("from_json") < plan.index("LeftSemi")


def test_global_sort_spreads_ties_across_partitions(spark, skewed):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        assert largest_task_share(global_sort(skewed.drop("id"), "key")) < 0.2


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        (
            "company_totals",
            ["GreaterThanOrEqual(month,2024-09)", "In(company_type"],
            "app_id",
        ),
        (
            "parameterized_query",
            ["EqualTo(country,Dor'Maleth)", "(month,2023-09-01)"],
            "note",
        ),
        ("year_over_year_traffic", ["GreaterThanOrEqual(month,2022-09-01)"], "domain"),
        ("traffic_revisions", ["EqualTo(endpoint,visits)"], "error"),
        ("report_calendar", [], "content"),
        ("parse_report_label", [], "xml"),
        ("market_concentration", ["In(company_type"], "store"),
        ("growth_drivers", ["GreaterThanOrEqual(month,2025-08-01)"], "note"),
        ("approx_market_leaders", ["GreaterThan(visits,0)"], "domain"),
        ("share_of_total", [], "store"),
        ("traffic_forecast", ["LessThan(month,2025-10-01)"], "domain"),
    ],
)
def test_job_scans_once_with_pushdown_and_pruning(
    spark, sample, final_plan, name, pushed, unread
):
    [scan] = re.findall("FileScan.*", final_plan(JOBS[name](spark, sample)))
    assert all(predicate in scan for predicate in pushed)
    assert f"{unread}:" not in scan.partition("ReadSchema")[2]


@pytest.mark.parametrize("name", ["market_concentration", "growth_drivers"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample, final_plan, name):
    assert re.search("WindowGroupLimit.*Partial", final_plan(JOBS[name](spark, sample)))


@pytest.mark.parametrize(
    ("name", "python_steps"),
    [
        ("csv_scan", 0),
        ("flatten_payloads", 0),
        ("resolve_source_ids", 1),
        ("match_expected_datasets", 1),
    ],
)
def test_python_udf_runs_once_and_only_for_xml(
    spark, sample, final_plan, name, python_steps
):
    plan = final_plan(JOBS[name](spark, sample))
    assert plan.count("EvalPython") == python_steps
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "market_share_report",
        "rank_movement",
        "segment_share_comparison",
        "catalog_changes",
        "catalog_history",
        "catalog_upsert",
        "audience_visits_report",
        "traffic_anomalies",
        "workbook_lineage",
    ],
)
def test_results_are_independent_of_partition_count_and_ansi_mode(
    spark, odd_rows, name
):
    with session_settings(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.ansi.enabled": "false"}
    ):
        assert_matches_sql(
            JOBS[name](spark, odd_rows), odd_rows, get_job_sql(JOBS[name])
        )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("market_share_report", "app_downloads"),
        ("workbook_lineage", "workbooks"),
    ],
)
def test_results_are_unaffected_by_task_retries(spark, odd_rows, name, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of the executor")

    df = read_table(spark, odd_rows, table)
    flaky_inputs = {table: df.mapInArrow(fail_first_attempt, df.schema)}
    assert_matches_sql(
        JOBS[name](spark, flaky_inputs), odd_rows, get_job_sql(JOBS[name])
    )


def test_duplicate_check_scales_partitions_with_row_count(
    spark, tables, final_plan, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    ratings = [{"one": n // 2, "table_suffix": "20250101"} for n in range(30 * cores)]
    traffic = [
        {"bounce_rate": rate}
        for rate in (0.0, -0.0, float("nan"), float("nan"), None, 1.0)
    ]
    inputs = tables(app_ratings=ratings, app_downloads=[{}], traffic_data=traffic)
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 10, raising=False)
    report = quality.input_quality_report(spark, inputs)
    partition_counts = re.findall(
        r"hashpartitioning\(.*, (\d+)\), ", final_plan(report)
    )
    assert sorted(map(int, partition_counts)) == [cores, cores, 3 * cores]
    duplicate_counts = [
        ("app_ratings", 15 * cores),
        ("app_downloads", 0),
        ("traffic_data", 2),
    ]
    assert_same_rows(report.select("table_name", "repeated_rows"), duplicate_counts)
