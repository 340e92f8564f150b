"""Tests for parsing workbooks, repointing their data sources and rolling them forward."""

import re
from collections import defaultdict
from datetime import date
from operator import itemgetter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import to_json
from rivalgauge.operators.workbooks import SOURCE_DETAILS, parse_workbooks
from rivalgauge.plans import workbooks
from rivalgauge.plans.steps import dashboards
from rivalgauge.sources.tables import read_table
from tests import brute_force
from tests.awkward import entry
from tests.support import assert_same_rows, at, input_rows, collect_rows, stored

SHEET = """<?xml version='1.0' encoding='utf-8' ?>
<!-- kept -->
<workbook xmlns:user='urn:user'><worksheets><worksheet name='Été &#233;'><table>
  <view><filter class='categorical' user:ui='list'><groupfilter function='union'>{}</groupfilter>
  </filter></view>
  <style><style-rule element='axis'>
    <encoding attr='space' type='space'{} scope='cols' major-units='months' />
  </style-rule></style>
</table></worksheet></worksheets></workbook>"""


def workbook(doc_id, xml, label="[market_share] Review, 2025-08", parent=None):
    return doc_id, 1, label, "a.twb", at(), parent, xml


def ids(rows):
    return sorted(row["doc_id"] for row in rows)


@pytest.fixture
def books(inputs):
    return input_rows(inputs, "workbooks")


def test_shred_xml_lists_elements_in_document_order(spark, inputs, books, output):
    parsed = brute_force.parsed(books)
    expected = [
        (book["doc_id"], *row)
        for book, root in parsed
        for row in brute_force.shred_workbook(root)
    ]
    assert_same_rows(workbooks.shred_xml(spark, inputs, output), expected)
    malformed = stored(output / "errors" / "malformed_workbooks")
    assert ids(malformed + [book for book, _ in parsed]) == ids(books)


def test_sources_resolve_to_connections_and_object_ids(spark, inputs, books):
    expected = [
        (book["doc_id"], *source)
        for book, root in brute_force.parsed(books)
        for source in brute_force.resolve_sources(root)
    ]
    assert_same_rows(workbooks.resolve_source_ids(spark, inputs), expected)
    connections, object_ids = (
        [(*row[:3], row[index]) for row in expected] for index in (4, 5)
    )
    assert_same_rows(dashboards.resolve_connection(spark, inputs), connections)
    assert_same_rows(dashboards.resolve_object_id(spark, inputs), object_ids)


def test_object_id_lookup_ignores_longer_key_with_same_prefix(spark, tables):
    children = "<parent-name>{}</parent-name><object-id>{}</object-id>"
    record = f"<metadata-record>{children}</metadata-record>"
    longer = record.format("[x_rank.csv]", "wrong")
    exact = record.format("[x.csv]", "right")
    xml = f"<workbook><datasource caption='x'>{longer}</datasource>{exact}</workbook>"
    result = workbooks.resolve_source_ids(spark, tables(workbooks=[workbook(1, xml)]))
    assert collect_rows(result) == [(1, 1, "x", "", "", "right")]


def test_source_resolution_avoids_quadratic_matching_on_large_workbook(spark, tables):
    record = "<metadata-record><parent-name>[{0}.csv]</parent-name><object-id>{0}</object-id>"
    source = f"<datasource>{record}</metadata-record></datasource><datasource caption='{{0}}'/>"
    xml = f"<workbook>{''.join(map(source.format, reversed(range(20_000))))}</workbook>"
    inputs = tables(workbooks=[workbook(1, xml)])
    parsed = parse_workbooks(read_table(spark, inputs, "workbooks"), SOURCE_DETAILS)
    assert parsed.select(F.length(to_json("outline"))).first()[0] < 3 * len(xml)
    resolved = workbooks.resolve_source_ids(spark, inputs)
    assert resolved.filter("object_id = caption").count() == 20_000
    assert (
        workbooks.shred_xml(spark, inputs).filter("source_pos = pos - 1").count()
        == 20_000
    )


def test_column_check_matches_brute_force_reference(spark, sample):
    files, required_columns = {}, defaultdict(set)
    for file in sorted(
        input_rows(sample, "csv_files"), key=itemgetter("file_name", "file_id")
    ):
        if key := re.fullmatch(r"(?:\d{6}_)?(.*)\.csv", file["file_name"]):
            header = set(
                next(iter(brute_force.parse_csv_records(file["content"])), [])
            ) - {""}
            files[file["workspace_id"], file["project"], key[1]] = (
                file["file_name"],
                header,
            )
    input_tables = (
        input_rows(sample, name) for name in ("workbooks", "export_manifest")
    )
    for book, project, key, (ordinal, *_) in brute_force.expected_sources(
        *input_tables
    ):
        source = list(brute_force.parse(book["xml"]).iter("datasource"))[ordinal - 1]
        for name in source.iterfind(".//metadata-record/remote-name"):
            if name.text:
                required_columns[
                    book["doc_id"], key, book["workspace_id"], project
                ].add(name.text)
    expected = []
    for (doc_id, key, *project_key), columns in required_columns.items():
        check_result = None, "no_file", None, None
        if (*project_key, key) in files:
            file_name, header = files[*project_key, key]
            column_diffs = (
                "|".join(sorted(diff)) for diff in (columns - header, header - columns)
            )
            check_result = (
                file_name,
                "fits" if columns <= header else "broken",
                *column_diffs,
            )
        expected.append((doc_id, key, *project_key, *check_result))
    assert len({row[5] for row in expected}) > 1
    assert_same_rows(workbooks.source_column_check(spark, sample), expected)


def test_column_check_unions_source_columns_and_matches_names_exactly(
    spark, tables, output
):
    def source(caption, *columns):
        children = "".join(f"<remote-name>{column}</remote-name>" for column in columns)
        record = (
            f"<connection><metadata-record>{children}</metadata-record></connection>"
        )
        return f"<datasource caption='{caption}'>{record}<remote-name>no</remote-name></datasource>"

    sources = [
        source("202509_a", "R&amp;D", "", "é", "Z"),
        source("202509_a.csv", "day", "b "),
    ]
    sources += [source(f"202509_{key}", "x", "x") for key in "bcd"]
    sources += [source("202509_e", ""), source("202508_a", "stale")]
    files = {
        "202509_a.csv": "é,Z,b ,day",
        "202510_a.csv": '\r\nday,"R&D",,b,z,z,"x,y"\r\n1',
        "b.csv": "x",
        "202510_c.csv": "",
        "202510_d.CSV": "x",
    }
    inputs = tables(
        workbooks=[
            workbook(1, f"<workbook>{''.join(sources)}</workbook>"),
            workbook(2, "<a"),
        ],
        export_manifest=[
            ("market_share", "", [entry(key, f"yyyymm_{key}") for key in "abcde"])
        ],
        csv_files=[
            (n, 1, "market_share", *file) for n, file in enumerate(files.items())
        ],
    )
    assert_same_rows(
        workbooks.source_column_check(spark, inputs, output).drop(
            "workspace_id", "project"
        ),
        [
            (1, "a", "202510_a.csv", "broken", "Z|b |é", "b|x,y|z"),
            (1, "b", "b.csv", "fits", "", ""),
            (1, "c", "202510_c.csv", "broken", "x", ""),
            (1, "d", None, "no_file", None, None),
        ],
    )
    assert ids(stored(output / "errors" / "malformed_workbooks")) == [2]


def test_expected_datasets_match_on_month_prefix_and_key(spark, inputs, books):
    matches = brute_force.expected_sources(books, input_rows(inputs, "export_manifest"))
    expected = [
        (book["doc_id"], source[0], book["workspace_id"], project, key, source[1])
        for book, project, key, source in matches
    ]
    assert expected
    assert_same_rows(workbooks.match_expected_datasets(spark, inputs), expected)


def test_template_catalog_refresh_upserts_workbook_sources(
    spark, inputs, books, output
):
    manifest = input_rows(inputs, "export_manifest")
    template = input_rows(inputs, "template_catalog")
    expected = brute_force.refresh_template(books, manifest, template)
    assert {entry["action"] for entry in expected} == {"inserted", "replaced", "kept"}
    assert_same_rows(
        workbooks.template_catalog_refresh(spark, inputs, output), expected
    )
    assert_same_rows(stored(output / "template_catalog.parquet"), expected)
    reasons = {row["reason"] for row in stored(output / "errors" / "skipped_workbooks")}
    assert reasons == {"no_project", "no_month", "malformed"}


def test_template_catalog_in_place_refresh_is_idempotent_after_initial_load(
    spark, odd_rows, tables
):
    input_tables = {
        name: input_rows(odd_rows, name) for name in ("workbooks", "export_manifest")
    }
    data_dir = tables(**input_tables)
    first = collect_rows(workbooks.template_catalog_refresh(spark, data_dir, data_dir))
    assert_same_rows(first, brute_force.refresh_template(*input_tables.values(), []))
    second = collect_rows(workbooks.template_catalog_refresh(spark, data_dir, data_dir))
    assert_same_rows([row[:-1] for row in second], [row[:-1] for row in first])
    assert "inserted" not in {row[-1] for row in second}


def test_missing_dataset_impact_lists_affected_worksheets(spark, inputs, books):
    current_keys = set(map(brute_force.key_of, input_rows(inputs, "current_catalog")))
    parsed, expected = brute_force.parsed(books), []
    for entry in input_rows(inputs, "template_catalog"):
        if brute_force.key_of(entry) not in current_keys:
            roots = [
                root
                for book, root in parsed
                if brute_force.matches_catalog_entry(book, entry)
            ]
            names = [
                sheet.get("name")
                for root in roots
                for sheet in root.findall("worksheets/worksheet")
                if entry["federated_name"]
                in [
                    source.get("name")
                    for source in sheet.findall(".//datasource[@name]")
                ]
            ]
            joined_names = "|".join(sorted(set(filter(None, names))))
            expected.append(
                (*brute_force.key_of(entry), len(roots), len(names), joined_names)
            )
    assert_same_rows(workbooks.missing_dataset_impact(spark, inputs), expected)


def test_classify_report_skips_already_classified_workbooks(
    spark, odd_rows, tables, output
):
    result = collect_rows(workbooks.classify_report(spark, odd_rows, output))
    classified = stored(output / "workbooks" / "filed")
    assert sorted(row["label"] for row in classified) == sorted(
        row[-1] for row in result
    )
    assert workbooks.classify_report(spark, tables(workbooks=classified)).isEmpty()


@pytest.fixture
def caption_inside_object_id(tables):
    return tables(
        workbooks=[
            workbook(1, "202508_a [202508_a.csv_AA]"),
            workbook(2, "nothing to find"),
        ],
        template_catalog=[
            (
                1,
                "market_share",
                "a",
                "202508_a",
                None,
                None,
                "[202508_a.csv_AA]",
                "a.twb",
            ),
            (1, "key_brands", "a", "202508_a", None, None, None, "gone.twb"),
        ],
        current_catalog=[
            (1, project, "a", "202509_a", None, None, "[202509_a.csv_BB]")
            for project in ("market_share", "key_brands")
        ],
    )


_LITERALS = st.text("aab.$\\EQé😀", max_size=3)
_CASES = st.tuples(st.text("aab.$\\EQé😀"), st.lists(st.tuples(_LITERALS, _LITERALS)))


_SHORT_TEXTS = st.text("ab]^- ", max_size=3)


@pytest.mark.parametrize("length", [1, 2, 4, 5, 130])
def test_lineage_resolves_chains_of_any_length_and_handles_cycles(
    spark, tables, length
):
    chain = [workbook(n, None, parent=n - 1) for n in range(length)]
    cycle = [workbook(1000 + n, None, parent=1000 + (n + 1) % 3) for n in range(5)]
    expected = [(n, 0, n, length - 1 - n) for n in range(length)]
    expected += [(book[0], None, None, None) for book in cycle]
    assert_same_rows(
        workbooks.workbook_lineage(spark, tables(workbooks=chain + cycle)), expected
    )
