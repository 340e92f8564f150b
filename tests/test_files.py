"""Tests for importing standalone files and archives. All corrupt content is synthetic."""

import json
import tracemalloc
from io import BytesIO
from operator import itemgetter
from zipfile import ZIP_DEFLATED, ZipFile

import pytest

from rivalgauge.plans.files import import_files
from rivalgauge.sources.files import iter_archive_members
from tests.support import archive, assert_same_rows, at, input_rows, stored

BOM = "\ufeff".encode()


def test_import_classifies_standalone_files_and_archive_members(spark, tables, output):
    standalone = {
        "exports/p/_a.csv": BOM + BOM + b"x",
        "exports/p/.empty.csv": b"",
        "exports/p/a.CSV": b"x",
        "a.json": b"{",
        "books/[p] T/a.twb": b"\xff",
        "books/[p] T/b.twb": None,
        "x/__MACOSX/y/a.csv": b"x",
        "my__MACOSX/a.DS_Store": b"x",
    }
    valid_zip = archive(
        ("./a.twb", "first"), ("/x/..//b.csv", "b"), ("a.twb", "last"), ("d/", "")
    )
    archives = {
        "Brands Market Share.twbx": valid_zip,
        "Litter": archive(("Data/.DS_Store", "")),
        "Checksum.twbx": valid_zip.replace(b"first", b"wrong"),
        "Cut.twbx": valid_zip[:-9],
        "Null.twbx": None,
        "Empty.twbx": archive(),
    }
    inputs = tables(
        loose_files=[
            (n, 7, path, at(), data)
            for n, (path, data) in enumerate(standalone.items())
        ],
        workbook_archives=[
            (n, 7, name, at(), data) for n, (name, data) in enumerate(archives.items())
        ],
    )
    label = "[key_brands] Brands Market Share"
    expected = [
        ("loose", 0, "exports/p/_a.csv", 7, "p", "csv", "\ufeffx"),
        ("loose", 1, "exports/p/.empty.csv", 7, "p", "csv", ""),
        ("loose", 2, "exports/p/a.CSV", 7, "p", "other", None),
        ("loose", 3, "a.json", 7, None, "catalog", "{"),
        ("loose", 4, "books/[p] T/a.twb", 7, "[p] T", "undecodable", None),
        ("loose", 5, "books/[p] T/b.twb", 7, "[p] T", "undecodable", None),
        ("loose", 6, "x/__MACOSX/y/a.csv", 7, "y", "litter", None),
        ("loose", 7, "my__MACOSX/a.DS_Store", 7, "my__MACOSX", "other", None),
        ("archive", 0, "a.twb", 7, label, "workbook", "last"),
        ("archive", 0, "x/b.csv", 7, label, "csv", "b"),
        ("archive", 1, "Data/.DS_Store", 7, "[unknown] Litter", "litter", None),
        ("archive", 2, "Checksum.twbx", 7, "[unknown] Checksum", "damaged", None),
        ("archive", 3, "Cut.twbx", 7, "[unknown] Cut", "damaged", None),
        ("archive", 4, "Null.twbx", 7, "[unknown] Null", "damaged", None),
    ]
    import_files(spark, inputs, output)
    assert_same_rows(import_files(spark, inputs, output), expected)
    expected_csv_files = [
        (0, 7, "p", "_a.csv", "\ufeffx"),
        (1, 7, "p", ".empty.csv", ""),
    ]
    assert_same_rows(input_rows(output, "csv_files"), expected_csv_files)
    assert_same_rows(input_rows(output, "catalog_files"), [(3, 7, at(), "{")])
    assert_same_rows(
        input_rows(output, "workbooks"), [(1, 7, label, "a.twb", at(), None, "last")]
    )
    rejected = stored(output / "errors" / "files_not_imported")
    assert_same_rows(
        rejected, [(*row[:4], row[5]) for row in expected if row[6] is None]
    )


def test_archive_extraction_memory_is_bounded_by_largest_member():
    buffer, member = BytesIO(), bytes(1 << 20)
    with ZipFile(buffer, "w", ZIP_DEFLATED) as zip_file:
        for i in range(100):
            zip_file.writestr(f"{i}.csv", member)
    tracemalloc.start()
    try:
        assert (
            sum(
                content == member
                for _, content in iter_archive_members(buffer.getvalue())
            )
            == 100
        )
        assert tracemalloc.get_traced_memory()[1] < 6 * len(member)
    finally:
        tracemalloc.stop()


@pytest.fixture
def tree(tmp_path):
    manifest = {
        "folders": [{"folder": "p", "queries": [{"filename_pattern": "yyyymm_sales"}]}]
    }
    contents = {
        "manifest.json": json.dumps(manifest, indent=2).encode(),
        "date_rules.json": b'{"day": {"p": ["sales"], "other": []}}',
        "7/exports/p/_empty.csv": b"",
        "7/exports/p/.100% é.csv": b"x",
        "7/books/ecommerce.twbx": archive(
            ("a.twb", "packed"), ("__MACOSX/._a.twb", "x")
        ),
        "8/books/[p] T/b.twb": b"loose",
        "notes/stray.csv": b"x",
    }
    for name, content in contents.items():
        path = tmp_path / "files [all]" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return tmp_path / "files [all]"


def test_directory_import_includes_empty_and_hidden_files(spark, tree, output):
    assert import_files(spark, tree, output, from_tree=True).count() == 5
    csv_files = map(itemgetter("file_name", "content"), input_rows(output, "csv_files"))
    assert set(csv_files) == {("_empty.csv", ""), (".100% é.csv", "x")}
    workbooks = map(
        itemgetter("workspace_id", "label", "xml"), input_rows(output, "workbooks")
    )
    assert set(workbooks) == {
        (7, "[ecommerce] ecommerce", "packed"),
        (8, "[p] T", "loose"),
    }
    assert_same_rows(input_rows(output, "date_rules"), [("day", "p", "sales")])
    assert input_rows(output, "export_manifest")[0]["folder"] == "p"
    assert stored(output / "errors" / "files_outside_workspaces") == [
        {"path": "notes/stray.csv"}
    ]
