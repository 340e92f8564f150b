"""Tests that duplicate JSON keys use the last value and a body must be exactly one JSON value.

The malformed bodies are synthetic.
"""

import json
from datetime import date

from pyspark.sql.functions import col

from rivalgauge.operators.payloads import parse_entries
from rivalgauge.plans.catalogs import catalog_json_export, catalog_scan
from rivalgauge.sources.tables import local_table
from tests.support import assert_same_rows, at, input_rows, collect_rows

JULY = date(2025, 7, 1)
ENTRY = '{"date":"2025-07-01","visits":3}'

VISITS_BODIES = {
    '{"visits":[{"date":"2025-07-01","visits":"n/a","visits":3}]}': [(JULY, 3)],
    '{"visits":[{"date":{"a":1},"date":"2025-07-01","visits":[],"visits":2.5e1}]}': [
        (JULY, 25)
    ],
    '{"visits":5,"visits":[%s,null,{}]}'
    % ENTRY: [(JULY, 3), (None, None), (None, None)],
    ' {"visits":[7], "note":"a \\" \\\\", "\\u0076isits" : [ %s ]} '
    % ENTRY: [(JULY, 3)],
    '{"visits":"none","visits":null}': [],
    '{"visits":[{"date":"2025-07-01","visits":3,"visits":"3"}]}': None,
    '{"visits":[%s],"visits":5}' % ENTRY: None,
    '{"visits":5,"visits":"[]"}': None,
    '{"visits":5,"visits":["{}"]}': None,
    "{\"visits\":5,'visits':[]}": None,
    '{"visits":5,"visits":[]} trailing': None,
    '{"visits":[%s]},null],"x":[1' % ENTRY: None,
    '{"visits":[%s]},null]}' % ENTRY: None,
    '{}],"items":[{"visits":[%s]}' % ENTRY: None,
    '{},"value":{"visits":[%s]}' % ENTRY: None,
    '{},"value"]': None,
    "{}}": None,
    '"{}"': None,
}


def entries_of(spark, endpoint, bodies):
    df = local_table(spark, [{"body": body} for body in bodies], "body string")
    return dict(df.select("body", parse_entries(col("body"), endpoint)).collect())


def test_parses_visits_bodies(spark):
    assert entries_of(spark, "visits", VISITS_BODIES) == VISITS_BODIES


def test_audience_parsing_uses_last_value_of_nested_duplicate_key(spark):
    body = '{"data":[{"date":"2025-7-1","dedup_data":1,"dedup_data":{"FIGURE":%s,"FIGURE":%s}}]}'
    body = body.replace("FIGURE", "total_deduplicated_audience")
    bodies = {body % ("true", 7): [(JULY, 7)], body % (7, "true"): None}
    assert entries_of(spark, "audience", bodies) == bodies


def test_catalog_scan_handles_duplicate_keys_at_every_level(spark, tables):
    bodies = [
        '{"p":{"a":"old","a":{"caption":"x"}}}',
        '{"p":[],"p":{"[_a]":{"caption":"[\\"é\\\\\\n]"}}}',
        '{"p":{"a":{"caption":{"k":1,"k":2},"caption":""}}}',
        '{"p":1,"p":{}}',
        '{"p":{"a":{"caption":"x"},"a":"{}"}}',
        '{"p":1,"p":{"a":{"caption":"x","caption":1}}}',
    ]
    inputs = tables(catalog_files=[(i, 1, at(), body) for i, body in enumerate(bodies)])
    df = catalog_scan(spark, inputs).select(
        "copy_id", "project", "dataset_key", "caption"
    )
    assert sorted(collect_rows(df)) == [
        (0, "p", "a", "x"),
        (1, "p", "[_a]", '["é\\\n]'),
        (2, "p", "a", ""),
        (3, "p", None, None),
    ]


def test_catalog_export_writes_indented_json_that_round_trips(
    spark, odd_rows, tables, output
):
    edge_case = (99, '["p"]', "a\\b\n", "é😀", "", None, "[x]", "\x00")
    template = [*collect_rows(input_rows(odd_rows, "template_catalog")), edge_case]
    inputs = tables(template_catalog=template, current_catalog=[(*edge_case, "path")])
    rows = catalog_json_export(spark, inputs, output).collect()
    for row in rows:
        parsed = json.loads(row.body)
        assert row.body == json.dumps(parsed, indent=2, ensure_ascii=False)
        assert (row.projects, row.datasets) == (
            len(parsed),
            sum(map(len, parsed.values())),
        )
        assert (
            output / "catalogs" / str(row.workspace_id) / row.file_name
        ).read_text() == row.body
    [current] = [json.loads(row.body) for row in rows if row.catalog == "current"]
    assert list(current['["p"]']["a\\b\n"])[3:] == [
        "object_id",
        "file_type",
        "file_path",
    ]
    files = [
        (1, row.workspace_id, at(), row.body)
        for row in rows
        if row.catalog == "template"
    ]
    assert_same_rows(
        catalog_scan(spark, tables(catalog_files=files)).drop("copy_id"), template
    )

    catalog_json_export(spark, tables(template_catalog=[]), output)
    assert [path.name for path in output.glob("catalogs/*/*")] == [
        "current_metadata.json"
    ]
