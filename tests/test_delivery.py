"""Test refreshing selected projects, verifying dashboards, and packaging them with their data."""

import pytest

from rivalgauge.plans.delivery import (
    refresh_verification,
    template_delivery_run,
    workbook_packages,
)
from tests import brute_force
from tests.awkward import entry
from tests.support import (
    archive,
    assert_same_rows,
    at,
    input_rows,
    members,
    collect_rows,
    stored,
)

TITLE = "Market Share 100%, 2025-08"
WORKBOOK = """<workbook><datasources><datasource caption='202509_sales' name='federated.old'>
  <named-connection name='textscan.old'>
    <connection class='textscan' directory='Data/csv' filename='202509_sales.csv'/>
  </named-connection>
</datasource></datasources></workbook>"""
SALES = "day,count\r\n2025-09-01,3\r\n"
AXIS = "attr='space' type='space' scope='cols' major-units='months'"


def connections(*locations):
    template = "<connection class='textscan' directory='{}' filename='{}'/>"
    return f"<workbook>{''.join(template.format(*location) for location in locations)}</workbook>"


def test_packages_contain_workbook_and_referenced_files(spark, sample, output):
    files = sorted(input_rows(sample, "csv_files"), key=lambda file: file["file_id"])
    expected = {}
    for workbook, root in brute_force.parsed(input_rows(sample, "workbooks")):
        content_by_name = {
            file["file_name"]: file["content"]
            for file in files
            if brute_force.matches_catalog_entry(
                workbook, file | {"twb_file": workbook["file_name"]}
            )
        }
        references = {
            f"{conn.get('directory')}/{conn.get('filename')}": conn.get("filename")
            for conn in root.iterfind(".//connection[@class='textscan']")
        }
        data_files = {
            path: content_by_name[name]
            for path, name in references.items()
            if name in content_by_name
        }
        package_files = {workbook["file_name"]: workbook["xml"]} | data_files
        expected[workbook["doc_id"]] = (
            len(data_files),
            len(references) - len(data_files),
            package_files,
        )
    assert any(data_files for data_files, _, _ in expected.values())
    assert expected == {
        row.doc_id: (
            row.data_files,
            row.missing_files,
            members(output / row.package_path),
        )
        for row in workbook_packages(spark, sample, output).collect()
    }


def test_prevents_path_traversal_in_package_and_member_names(spark, tables, output):
    folders = ["../up", "/root", "C:", "a\\..\\..", "in..side", "./in..side/"]
    xml = connections(*((folder, "a") for folder in folders))
    inputs = tables(
        workbooks=[(1, 2, "[p] ../../x", "../a.twb", at(), None, xml)],
        csv_files=[(1, 2, "p", "a", "")],
    )
    path = "packages/2/1/_._.._x.twbx"
    result_df = workbook_packages(spark, inputs, output)
    assert collect_rows(result_df) == [
        (1, 2, "_._.._x.twbx", path, "_._a.twb|in..side/a", 1, 4)
    ]
    assert list(members(output / path)) == ["_._a.twb", "in..side/a"]


def test_resumed_run_refreshes_and_repackages_archives(spark, tables, output):
    other_xml = connections(("Data", "kept.csv"), ("Data", "lost.csv"))
    unchanged_files = {
        "Data/csv/202509_sales.csv": "old",
        "Data/kept.csv": "\ufeffk",
        "sub/c.twb": WORKBOOK,
    }
    original_files = {
        "a.twb": WORKBOOK,
        "b.twb": other_xml,
        "Data/csv/202510_sales.csv": "stale",
        **unchanged_files,
    }
    archives = [
        archive(*original_files.items(), (".DS_Store", ""), ("__MACOSX/._a.twb", "")),
        # Simulate corrupt input: a truncated workbook and bytes that are not a ZIP archive.
        archive(("broken.twb", "<workbook")),
        b"not an archive",
        archive(("sub/c.twb", WORKBOOK)),
        archive(),
    ]
    inputs = tables(
        workbook_archives=[
            (n, 7, f"{TITLE}.twbx", at(), data) for n, data in enumerate(archives)
        ],
        export_manifest=[("market_share", "M", [entry("Sales", "yyyymm_sales")])],
        csv_files=[(1, 7, "market_share", "202510_sales.csv", SALES)],
        date_rules=[],
    )
    template_delivery_run(spark, inputs, output, stop_after="comparison")
    assert not (output / "packages").exists()
    rows = sorted(collect_rows(template_delivery_run(spark, inputs, output)))
    assert not any(output.rglob("_replaced")), "a finished stage was run again"
    name = f"{TITLE}.twbx"
    paths = [f"packages/7/{n}/{TITLE}.twbx" for n in (0, 1)]
    assert rows == [
        (
            0,
            7,
            "packed",
            name,
            paths[0],
            "|".join(sorted(original_files)),
            1,
            2,
            4,
            0,
            0,
        ),
        (1, 7, "packed", name, paths[1], "broken.twb", 0, 0, 0, 0, 0),
        (2, 7, "damaged", *[None] * 8),
        (3, 7, "no_workbook", *[None] * 8),
        (4, 7, "no_workbook", *[None] * 8),
    ]
    package_files = members(output / paths[0])
    assert "202509" not in package_files.pop("a.twb")
    assert package_files == {
        "b.twb": other_xml,
        "Data/csv/202510_sales.csv": SALES,
        **unchanged_files,
    }
    [missing_file] = stored(output / "errors" / "missing_package_files")
    assert missing_file["path"] == "Data/lost.csv"


def test_archive_write_failure_does_not_affect_other_archives(spark, tables, output):
    locations = [("/../Data/.", "a.txt"), ("Data//b", "c.csv"), ("Data", "b/c.csv")]
    valid_archive = archive(("a.twb", connections(*locations)))
    archives = {
        ".Market Share: EU": valid_archive,
        f"Market Share {'月' * 85}": valid_archive,
        "../../Market Share": valid_archive,
        # This member path exceeds the ZIP length limit, which is only detected at write time.
        "Market Share": archive(("a.twb", connections(("d" * 70_000, "a.txt")))),
    }
    inputs = tables(
        workbook_archives=[
            (n, 7, f"{title}.twbx", at(), data)
            for n, (title, data) in enumerate(archives.items())
        ],
        export_manifest=[],
        csv_files=[
            (1, 7, "market_share", "a.txt", "a"),
            (2, 7, "market_share", "b/c.csv", "c"),
        ],
        date_rules=[],
    )
    path = "packages/7/0/.Market Share: EU.twbx"
    member_paths = "Data/a.txt|Data/b/c.csv|a.twb"
    assert sorted(collect_rows(template_delivery_run(spark, inputs, output))) == [
        (0, 7, "packed", ".Market Share: EU.twbx", path, member_paths, 0, 0, 0, 0, 0),
        *((package_id, 7, "failed", *[None] * 8) for package_id in (1, 2, 3)),
    ]
    assert members(output / path)["Data/b/c.csv"] == "c"
    assert list(output.glob("packages/7/*/*")) == [output / path]
    failed_packages = stored(output / "errors" / "unwritten_packages")
    errors = {row["package_id"]: row["error"] for row in failed_packages}
    assert (
        sorted(errors) == [1, 2, 3]
        and "255 bytes" in errors[1]
        and all(errors.values())
    )


def test_workbook_with_overlong_title_has_null_package_path(spark, tables, output):
    labels = ["[p] Short", f"[p] {'月' * 85}"]
    workbooks = [
        (n, 7, label, "a.twb", at(), None, "<workbook/>")
        for n, label in enumerate(labels)
    ]
    result_df = workbook_packages(
        spark, tables(workbooks=workbooks, csv_files=[]), output
    )
    expected = [(0, "packages/7/0/Short.twbx"), (1, None)]
    assert_same_rows(result_df.select("doc_id", "package_path"), expected)
    assert [
        row["package_id"] for row in stored(output / "errors/unwritten_packages")
    ] == [1]


def test_verification_finds_stale_elements_at_any_depth(spark, tables):
    def make_month_filter(*months, level="[mn:month:ok]"):
        groups = "".join(
            f"<groupfilter level='{level}' member='{month}'/>" for month in months
        )
        return f"<filter><groupfilter function='union'>{groups}</groupfilter></filter>"

    fresh = f"""<datasource caption='202510_a'/><datasource caption='2025090_a'/><datasource/>
        <!-- <datasource caption='202401_a'/> --> {make_month_filter("#2025-09-01#", "2025-08")}
        {make_month_filter("all")} {make_month_filter("2020-01", level="[yr:year:ok]")}
        <style-rule element='axis'><encoding {AXIS} major-origin='#2023-09-01 00:00:00#'/>
        </style-rule><style-rule element='cell'><encoding {AXIS}/></style-rule>"""
    stale = f"""<datasource caption='202509_a&amp;b'/><dashboards>
        <datasource caption='202509_a&#38;b'/>{make_month_filter("&quot;2025-10&quot;", "2025-09")}
        <style-rule element='axis'><encoding/><encoding {AXIS}/></style-rule></dashboards>"""
    xml_docs = [
        f"<workbook>{fresh}</workbook>",
        f"<workbook>{fresh}{stale}</workbook>",
        "<a",
        None,
    ]
    inputs = tables(
        workbooks=[(n, 7, "", "", at(), None, xml) for n, xml in enumerate(xml_docs)]
    )
    assert_same_rows(
        refresh_verification(spark, inputs, refresh=False),
        [
            (1, 7, "stale_source", "202509_a&b", 2),
            (1, 7, "stale_filter", "2025-10", 1),
            (1, 7, "stale_axis", "", 1),
            (2, 7, "malformed", "", 1),
            (3, 7, "malformed", "", 1),
        ],
    )
