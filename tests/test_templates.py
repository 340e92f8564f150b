"""Tests for unpacking template archives into working folders. All corrupt data is synthetic."""

from collections import defaultdict
from io import BytesIO
from operator import itemgetter
from zipfile import ZipFile

import pytest
from pyspark.sql.functions import col, lit

from rivalgauge.plans.templates import WorkingFolders, unpack_archives, unpack_templates
from rivalgauge.sources.folders import Folder
from rivalgauge.sources.tables import read_table
from tests.support import (
    archive,
    assert_same_rows,
    at,
    input_rows,
    collect_rows,
    stored,
)

KEYWORDS = {
    "ecommerce": "ecommerce",
    "brands": "key_brands",
    "market share": "market_share",
}


def reference_members(content):
    try:
        with ZipFile(BytesIO(content), metadata_encoding="utf-8") as zf:
            members = [
                (member.filename.split("/"), zf.read(member))
                for member in zf.infolist()
            ]
    except Exception:
        return None
    paths = (
        "/".join(p for p in parts if p not in ("", ".", "..")) for parts, _ in members
    )
    return {path: data for path, (parts, data) in zip(paths, members) if parts[-1]}


def reference_unpack(archives, folders, force):
    """Unpack the archives sequentially into `folders` and return the expected ledger rows."""
    statuses = []
    for row in sorted(archives, key=itemgetter("saved_at", "archive_id")):
        title = row["file_name"].removesuffix(".twbx")
        project = next(
            (KEYWORDS[word] for word in KEYWORDS if word in title.lower()), "unknown"
        )
        files = folders[folder := (row["workspace_id"], f"[{project}] {title}")]
        if not force and any(
            path.endswith(".twb") and "/" not in path for path in files
        ):
            status = "skipped"
        elif (members := reference_members(row["content"])) is None:
            status = "failed"
        else:
            files |= members
            status = "unpacked"
        statuses.append(((row["archive_id"], *folder, status), files))
    return [
        (*row, len(files), sum(map(len, files.values()))) for row, files in statuses
    ]


def test_unpack_matches_sequential_reference(spark, sample, output):
    archives = read_table(spark, sample, "workbook_archives")
    rows = input_rows(sample, "workbook_archives")
    store = WorkingFolders(Folder(spark, output))
    folders = defaultdict(dict)
    for modulus, force in [(2, False), (1, False), (1, True)]:
        ledger = unpack_archives(
            archives.filter(col("archive_id") % modulus == 0), store, force
        )
        batch = [row for row in rows if row["archive_id"] % modulus == 0]
        assert_same_rows(ledger.drop("error"), reference_unpack(batch, folders, force))
    expected = [
        (*folder, *file) for folder, files in folders.items() for file in files.items()
    ]
    assert_same_rows(
        store.files().select("workspace_id", "folder", "path", "content"), expected
    )


@pytest.fixture
def store(spark, output):
    return WorkingFolders(Folder(spark, output) / "working_folders")


def read_file_contents(store):
    return dict(collect_rows(store.files().select("path", "content")))


def test_unpack_preserves_edits_unless_forced(spark, tables, output, store):
    payloads = [
        archive(("sub/a.twb", "deep"), (".DS_Store", "")),
        b"not an archive",
        archive(("./a.twb", "first"), ("data.csv", "1")),
        None,
        archive(("a.twb", "last")),
    ]
    rows = [(-i, 7, "T.twbx", at(i), data) for i, data in enumerate(payloads)]
    inputs = tables(workbook_archives=rows)

    def run_unpack(**options):
        ledger = unpack_templates(spark, inputs, output, **options).collect()
        assert all(bool(row.error) == (row.status == "failed") for row in ledger)
        return (
            " ".join(row.status for row in sorted(ledger, reverse=True)),
            ledger[0][4:6],
        )

    assert run_unpack() == ("unpacked failed unpacked skipped skipped", (4, 10))
    store.put(
        store.files().filter("path = 'a.twb'").withColumn("content", lit(b"my edit"))
    )
    assert run_unpack() == ("skipped skipped skipped skipped skipped", (4, 12))
    assert read_file_contents(store)["a.twb"] == b"my edit"
    assert run_unpack(force=True) == (
        "unpacked failed unpacked failed unpacked",
        (4, 9),
    )
    expected = {
        "sub/a.twb": b"deep",
        ".DS_Store": b"",
        "a.twb": b"last",
        "data.csv": b"1",
    }
    assert read_file_contents(store) == expected
    assert [
        len(stored(path)) for path in output.glob("working_folders/ledgers/0*")
    ] == [5] * 3


def test_interrupted_run_leaves_folders_unchanged(
    spark, tables, output, store, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    inputs = tables(workbook_archives=[(1, 7, "T.twbx", at(), archive(("a.twb", "x")))])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "_move_to", raise_interrupt)
        unpack_templates(spark, inputs, output)
    assert read_file_contents(store) == {}
    assert unpack_templates(spark, inputs, output).first().status == "unpacked"
