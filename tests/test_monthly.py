"""End-to-end tests for the monthly runs, including stopping and resuming them."""

import pyarrow.parquet as pq
import pytest
from rivalgauge.plans.steps.dashboards import catalog_refresh
from tests import brute_force
from tests.awkward import entry
from tests.support import assert_same_rows, input_rows, stored


def expected_template(inputs):
    table_names = "workbooks", "export_manifest", "template_catalog"
    return brute_force.refresh_template(
        *(input_rows(inputs, name) for name in table_names)
    )


def index_by_key(catalog):
    return {brute_force.key_of(entry): entry for entry in catalog}


def catalogs_match(workspace_id, template, current):
    template_keys = {key for key in index_by_key(template) if key[0] == workspace_id}
    current_keys = {key for key in current if key[0] == workspace_id}
    return template_keys == current_keys if template_keys or current_keys else None


def assert_refreshed(rows, inputs, output):
    """Check refreshed workbooks against the brute-force reference, using the published IDs."""
    workbooks = {
        workbook["doc_id"]: workbook for workbook in input_rows(inputs, "workbooks")
    }
    template = expected_template(inputs)
    current = index_by_key(stored(output / "current_catalog.parquet"))
    assert sorted(row["doc_id"] for row in rows) == sorted(workbooks)
    for row in rows:
        workbook = workbooks[row["doc_id"]]
        rules, hits, repointed_xml = brute_force.repointed(workbook, template, current)
        assert (row["rules"], row["hits"]) == (rules, hits)
        actual = row["xml"], row["axis_updated"], row["filters_updated"]
        if brute_force.get_project_to_roll(workbook):
            brute_force.assert_rolled(repointed_xml, *actual)
        else:
            assert actual == (repointed_xml, 0, 0)
    assert any(row["hits"] for row in rows)
    return template, current


def test_catalog_refresh_repoints_to_latest_published_datasets(spark, inputs):
    template = expected_template(inputs)
    current = index_by_key(input_rows(inputs, "current_catalog"))
    expected = [
        (
            workbook["doc_id"],
            workbook["workspace_id"],
            catalogs_match(workbook["workspace_id"], template, current),
            *brute_force.repointed(workbook, template, current),
        )
        for workbook in input_rows(inputs, "workbooks")
    ]
    assert_same_rows(catalog_refresh(spark, inputs), expected)


def test_catalog_refresh_dry_run_matches_real_run_without_writing(
    spark, odd_rows, output
):
    dry_run_rows = catalog_refresh(
        spark, odd_rows, output, ["key_brands"], dry_run=True
    ).collect()
    assert not output.exists()
    assert_same_rows(
        catalog_refresh(spark, odd_rows, output, ["key_brands"]), dry_run_rows
    )
    updated = stored(output / "workbooks" / "repointed" / "status=updated")
    assert {row["doc_id"] for row in updated} == {
        row.doc_id for row in dry_run_rows if row.hits
    }
    assert all(row["label"].startswith("[key_brands]") for row in updated)
    assert stored(output / "catalog_comparison") and stored(output / "catalog_actions")
