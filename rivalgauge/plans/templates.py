"""Incrementally extract template archives into each team's working folders."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    lit,
    octet_length,
    struct,
    when,
)

from rivalgauge.operators.groups import join_summary, latest
from rivalgauge.operators.inventory import archive_folder
from rivalgauge.session import checkpoint
from rivalgauge.sources.files import WORKBOOK_ENDING, inspect_archives, unzip
from rivalgauge.sources.folders import (
    Folder,
    Location,
    resolve_output_folder,
    scratch_folder,
)
from rivalgauge.sources.tables import Inputs, read_table
from rivalgauge.sources.upserts import UpsertTable

SKIPPED = "skipped"
FAILED = "failed"
UNPACKED = "unpacked"

_FOLDER_KEY = ["workspace_id", "folder"]
_FILE_KEY = [*_FOLDER_KEY, "path"]
_ARCHIVE_ORDER = ["saved_at", "archive_id"]
_LISTING_SCHEMA = """
    workspace_id bigint, folder string, path string, saved_at timestamp_ltz, archive_id bigint,
    version bigint, size bigint"""


@dataclass(frozen=True)
class WorkingFolders:
    """A single table of the files in all workspace folders, plus an audit ledger per run.

    Each write is atomic and stores only the affected files.
    """

    location: Folder

    def files(self) -> DataFrame:
        """Return all files with their `content`, keyed by `workspace_id`, `folder` and `path`."""
        return self._table(f"{_LISTING_SCHEMA}, content binary").read()

    def listing(self) -> DataFrame:
        """Return file metadata, including `size` and source archive, without reading content."""
        return self._table(_LISTING_SCHEMA).read()

    def put(self, files_df: DataFrame) -> None:
        """Upsert files by path, keeping the most recently saved row if a path is duplicated."""
        table = self._table(f"{_LISTING_SCHEMA}, content binary")
        version = lit(table.next_number())
        size = octet_length("content")
        metadata_cols = version.cast("bigint").alias("version"), size.cast(
            "bigint"
        ).alias("size")
        table.upsert(
            files_df.select(*_FILE_KEY, *_ARCHIVE_ORDER, *metadata_cols, "content")
        )

    def next_ledger(self) -> Folder:
        """Return the `ledgers/<number>` folder where the next run records its archive statuses."""
        ledgers_dir = self.location / "ledgers"
        return ledgers_dir / f"{max(map(int, ledgers_dir.names()), default=0) + 1:06d}"

    def _table(self, schema: str) -> UpsertTable:
        deduplicate = partial(
            latest, keys=_FILE_KEY, order=["version", *_ARCHIVE_ORDER]
        )
        return UpsertTable(self.location / "files", schema, deduplicate)


def _is_top_level_workbook(path: Column) -> Column:
    return path.endswith(WORKBOOK_ENDING) & ~path.contains("/")


def _resolve_archive_statuses(candidates_df: DataFrame, force: bool) -> DataFrame:
    """Return the `archive_id`, `status` and `error` of each archive that is not skipped.

    Unless `force` is set, processing for a folder stops after the first valid archive that
    contains a top-level workbook.
    """
    sort_key = struct(*_ARCHIVE_ORDER)
    has_workbook = exists("paths", _is_top_level_workbook)
    inspected_df = checkpoint(
        inspect_archives(candidates_df).withColumn("fills", has_workbook).drop("paths")
    )
    if not force:
        cutoffs_df = (
            inspected_df.filter("fills")
            .groupBy(_FOLDER_KEY)
            .agg(F.min(sort_key).alias("last_turn"))
        )
        inspected_df = join_summary(inspected_df, cutoffs_df, _FOLDER_KEY, "left")
        inspected_df = inspected_df.filter(sort_key <= coalesce("last_turn", sort_key))
    status = when(col("error").isNull(), UNPACKED).otherwise(FAILED)
    return inspected_df.select("archive_id", status.alias("status"), "error")


def unpack_archives(
    archives_df: DataFrame, store: WorkingFolders, force: bool = False
) -> DataFrame:
    """Extract archives into their folders in `store`, then write and return the run's ledger.

    Archives are applied in the order they were saved. Unless `force` is set, an archive is
    `skipped` if its folder has a top-level workbook by that point, which preserves edits to the
    folder. A corrupt archive is marked `failed` with an `error` and changes nothing. All others are
    `unpacked`, overwriting any files at the same paths. `file_count` and `byte_count` are the
    folder's totals after the run.
    """
    keyed_df = archives_df.withColumn("folder", archive_folder()).select(
        *_FOLDER_KEY, *_ARCHIVE_ORDER, "content"
    )
    with scratch_folder(archives_df.sparkSession) as temp_dir:
        # Materialize both lookups so Spark knows their sizes before shuffling any archive content.
        populated_df = store.listing().filter(
            _is_top_level_workbook(col("path")) & lit(not force)
        )
        populated_df = (temp_dir / "filled").write_table(
            populated_df.select(_FOLDER_KEY).distinct()
        )
        statuses_df = _resolve_archive_statuses(
            keyed_df.join(populated_df, _FOLDER_KEY, "left_anti"), force
        )
        statuses_df = (temp_dir / "outcomes").write_table(statuses_df)
        valid_df = statuses_df.filter(col("status") == UNPACKED)
        store.put(unzip(keyed_df.join(valid_df, "archive_id", "left_semi")))

        totals_df = (
            store.listing()
            .groupBy(_FOLDER_KEY)
            .agg(count("*").alias("file_count"), F.sum("size").alias("byte_count"))
        )
        ledger_df = (
            join_summary(
                keyed_df.join(statuses_df, "archive_id", "left"),
                totals_df,
                _FOLDER_KEY,
                "left",
            )
            .fillna({"status": SKIPPED, "file_count": 0, "byte_count": 0})
            .select(
                "archive_id",
                *_FOLDER_KEY,
                "status",
                "file_count",
                "byte_count",
                "error",
            )
        )
        return store.next_ledger().write_table(ledger_df)


def unpack_templates(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    force: bool = False,
) -> DataFrame:
    """Extract newly delivered templates and return the status of every archive.

    Folders persist across runs in `working_folders`; use `WorkingFolders` to read or edit them.
    An archive whose folder already has a workbook is skipped unless `force` is set.
    """
    store = WorkingFolders(resolve_output_folder(spark, output_dir) / "working_folders")
    return unpack_archives(read_table(spark, inputs, "workbook_archives"), store, force)
