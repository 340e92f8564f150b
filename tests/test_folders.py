"""Tests for dataset overwrites, table upserts, and the shared folder."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from rivalgauge.operators.groups import latest
from rivalgauge.session import get_shared_folder
from rivalgauge.sources.folders import Folder, resolve_output_folder, scratch_folder
from rivalgauge.sources.tables import local_table
from rivalgauge.sources.upserts import UpsertTable
from tests.support import collect_rows, stored


def test_overwrite_retains_previous_table_for_rollback(spark, output):
    table = Folder(spark, output) / "t"
    table.write_table(spark.range(1))
    assert collect_rows(table.write_table(spark.range(5, 6))) == [(5,)]
    assert stored(output / "_replaced" / "t" / "000001") == [{"id": 0}]


def test_interrupted_write_keeps_previous_table_and_removes_partial_output(
    spark, output
):
    table = Folder(spark, output) / "t"
    table.write_table(spark.range(1))
    with pytest.raises(KeyboardInterrupt), table.replacing() as staging_path:
        spark.range(9).write.parquet(staging_path)
        raise KeyboardInterrupt
    assert collect_rows(table.read_table()) == [(0,)]
    assert not Path(staging_path).exists()


def test_interrupted_swap_keeps_previous_table_readable(spark, output, monkeypatch):
    table = Folder(spark, output) / "t"
    original_move = Folder._move_to
    table.write_table(spark.range(1))

    def move_then_interrupt(source, target):
        original_move(source, target)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "_move_to", move_then_interrupt)
        table.write_table(spark.range(9))
    assert collect_rows(table.read_table()) == [(0,)]
    assert table.write_table(spark.range(9)).count() == 9


def test_distinct_names_map_to_distinct_paths_inside_folder(spark, output):
    names = ["..", ".", "", "%", "a/b", "a%2Fb", "_a", "%5Fa", "a:b", "[x]*", "é"]
    names += ["x" * 400, "x" * 401]
    for name in names:
        (Folder(spark, output) / name).write_note(name)
    assert sum(path.is_file() for path in output.rglob("[!._]*")) == len(names)
    assert [(Folder(spark, output) / name).read_note() for name in names] == names


def test_path_without_scheme_resolves_to_default_filesystem(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.shared.link./reports", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://shared")
    try:
        assert (
            Folder(spark, "/reports/São 1%").uri
            == "viewfs://shared/reports/S%C3%A3o%201%25"
        )
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")


def test_default_and_scratch_folders_are_unique_subfolders_of_shared_folder(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert (
        resolve_output_folder(spark, None).path
        != resolve_output_folder(spark, None).path
    )
    with scratch_folder(spark) as scratch:
        (scratch / "note").write_note("x")
        assert Path(scratch.path).parent == shared_dir
    assert shared_dir.exists() and not scratch.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_upsert_handles_duplicate_and_late_records_across_compaction(spark, output):
    schema = "key int, version int"
    deduplicate = partial(latest, keys=["key"], order=["version"])
    table = UpsertTable(Folder(spark, output), schema, deduplicate, max_parts=2)
    expected = {}
    assert table.read().isEmpty()
    for key, version in [(1, 5), (2, 1), (2, 1), (1, 3), (2, 2), (3, 1)]:
        table.upsert(local_table(spark, [{"key": key, "version": version}], schema))
        expected[key] = max(version, expected.get(key, 0))
        assert sorted(collect_rows(table.read())) == sorted(expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2
    superseded = {Path(part.path).name for part in table.superseded_parts()}
    assert len(superseded) == 4
    assert not superseded & {
        Path(file).parent.name for file in table.read().inputFiles()
    }
