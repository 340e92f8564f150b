"""Test snapshot publishing, catalog reconciliation and upserts."""

import json
import re
from datetime import date

from rivalgauge.plans import catalogs
from rivalgauge.plans.steps.dashboards import surrogate_ids
from tests.support import assert_same_rows, at, collect_rows, stored

IDS = ("federated_name", "textscan_name", "object_id")


def test_surrogate_ids_are_deterministic_and_depend_on_salt(spark, odd_rows):
    snapshot_ids = set(
        collect_rows(catalogs.monthly_snapshot(spark, odd_rows, salt="a").select(*IDS))
    )
    assert snapshot_ids <= set(
        collect_rows(surrogate_ids(spark, odd_rows, salt="a").select(*IDS))
    )
    salt_b_values = {
        value
        for row in collect_rows(surrogate_ids(spark, odd_rows, salt="b"))
        for value in row
    }
    assert not salt_b_values & {value for row in snapshot_ids for value in row}


def test_unmatched_project_produces_single_action(spark, tables):
    common_rows = [(1, "p", "a"), (2, "p", "a")]
    inputs = tables(
        template_catalog=[*common_rows, (1, "p", "b"), (1, "q", "x"), (1, "q", "z")],
        current_catalog=[*common_rows, (1, "p", "c"), (1, "r", "y")],
    )
    expected_actions = [
        (1, "q", None, "add_project"),
        (1, "r", None, "remove_project"),
        (1, "p", "b", "add_dataset"),
        (1, "p", "c", "remove_dataset"),
    ]
    expected_summary = [
        (1, "p", "both", "b", "c", False, False),
        (1, "q", "template_only", "x,z", "", False, False),
        (1, "r", "current_only", "", "y", False, False),
        (2, "p", "both", "", "", True, True),
    ]
    assert_same_rows(catalogs.reconcile_actions(spark, inputs), expected_actions)
    assert_same_rows(catalogs.catalog_match_summary(spark, inputs), expected_summary)


def test_upsert_precedence_is_month_prefix_then_suffix_then_completeness(
    spark, tables, output
):
    cases = [
        ("202508_a", "set", "202509_a", "replaced"),
        ("202508_a", "set", "202507_a", "kept"),
        ("202508_a", "", "202507_a 01", "kept"),
        ("202508_a", "set", "202508_a.csv", "kept"),
        ("202508_a", "set", "202508_a 01", "replaced"),
        ("202508_a", "", "202508_a", "replaced"),
        ("a", "set", "202507_a", "replaced"),
        ("202508_a", "set", None, "replaced"),
    ]
    template_rows = [
        (n, "p", "a", case[0], None, None, case[1]) for n, case in enumerate(cases)
    ]
    payloads = [json.dumps({"p": {"a": {"caption": case[2]}}}) for case in cases]
    payloads += ['{"p": {"a": {}}}', '{"p": {"a": {']
    catalog_files = [(n, n, at(), payload) for n, payload in enumerate(payloads)]
    inputs = tables(template_catalog=template_rows, catalog_files=catalog_files)
    merged = sorted(collect_rows(catalogs.catalog_upsert(spark, inputs, output)))
    assert [row[-1] for row in merged] == [case[3] for case in cases] + ["inserted"]
    assert (
        collect_rows(stored(output / "errors" / "unreadable_copies"))
        == catalog_files[-1:]
    )


def test_deleted_then_reinserted_key_starts_new_version(spark, tables):
    json_template = '{"p": {"a": {"caption": "x", "twb_file": "%s"}}}'
    payloads = [
        json_template % "one",
        "unreadable",
        json_template % "two",
        "{}",
        json_template % "one",
    ]
    inputs = tables(
        catalog_files=[(9 - n, 1, at(n), payload) for n, payload in enumerate(payloads)]
    )
    history_df = catalogs.catalog_history(spark, inputs).select(
        "version", "valid_from", "valid_to"
    )
    assert sorted(collect_rows(history_df)) == [(1, at(0), at(3)), (2, at(4), None)]


def test_report_calendar_handles_year_boundary(spark, tables):
    names = ["202501_a.csv", "202412_a.csv", "202513_a.csv"]
    inputs = tables(
        csv_files=[(n, 1, "market_share", name, "") for n, name in enumerate(names)]
    )
    date_range = date(2022, 12, 1), date(2024, 12, 1)
    assert collect_rows(catalogs.report_calendar(spark, inputs)) == [
        (
            1,
            "202501",
            "2024-12",
            "2024-10,2024-11,2024-12",
            *date_range,
            "#2022-12-01 00:00:00#",
        )
    ]
