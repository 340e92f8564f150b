"""Streaming job that mirrors saved catalog copies into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline_outer

from rivalgauge.operators.catalog_copies import (
    COPY_ORDER,
    parse_copies,
    unreadable_copies,
)
from rivalgauge.operators.catalogs import DATASET_KEY, TEMPLATE_FIELDS
from rivalgauge.operators.filters import having
from rivalgauge.operators.groups import join_summary, latest
from rivalgauge.sources.folders import Folder, Location, resolve_output_folder
from rivalgauge.sources.tables import SCHEMAS, Inputs, read_stream
from rivalgauge.sources.upserts import UpsertTable, quarantine
from rivalgauge.streaming.runner import run_foreach_batch

_COPY_KEY = ["workspace_id", *COPY_ORDER]


def stream_catalog_mirror(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Mirror each workspace's latest readable catalog into the flat `catalog_mirror` table.

    A newer copy replaces all rows for its workspace, so it can insert, update and delete datasets.
    Unreadable copies are quarantined and leave the mirror unchanged.
    """
    output = resolve_output_folder(spark, output_dir)
    folder = output / "catalog_mirror"
    copies = parse_copies(read_stream(spark, inputs, "catalog_files", files_per_batch))
    quarantine_table = quarantine(folder / "quarantine", SCHEMAS["catalog_files"])
    run_foreach_batch(
        copies,
        folder,
        lambda batch: quarantine_table.upsert(unreadable_copies(batch)),
        lambda batch: _mirror_table(folder).upsert(_flatten_latest_copies(batch)),
    )
    return read_catalog_mirror(spark, output.path)


def read_catalog_mirror(spark: SparkSession, output_dir: Location) -> DataFrame:
    """Read the current output of `stream_catalog_mirror` without starting a stream or writing."""
    entries = _mirror_table(Folder(spark, output_dir) / "catalog_mirror").read()
    return having(entries, "dataset_key").select(
        *DATASET_KEY, "copy_id", *TEMPLATE_FIELDS
    )


def _mirror_table(folder: Folder) -> UpsertTable:
    string_fields = ", ".join(
        f"{name} string" for name in ("project", "dataset_key", *TEMPLATE_FIELDS)
    )
    schema = (
        f"workspace_id bigint, saved_at timestamp_ltz, copy_id bigint, {string_fields}"
    )
    return UpsertTable(folder / "table", schema, _filter_to_latest_copies)


def _flatten_latest_copies(copies: DataFrame) -> DataFrame:
    """Flatten each workspace's latest readable copy into catalog entries.

    An empty copy produces a tombstone row with a null dataset key, so it supersedes older copies.
    """
    readable_copies = copies.filter("readable").select(*_COPY_KEY, "projects")
    latest_copies = latest(readable_copies, ["workspace_id"], COPY_ORDER)
    projects = latest_copies.select(*_COPY_KEY, inline_outer("projects"))
    return projects.select(*_COPY_KEY, "project", inline_outer("datasets"))


def _filter_to_latest_copies(entries: DataFrame) -> DataFrame:
    latest_keys = latest(entries.select(_COPY_KEY), ["workspace_id"], COPY_ORDER)
    return join_summary(entries, latest_keys, _COPY_KEY, "left_semi").distinct()
