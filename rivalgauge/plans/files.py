"""Ingest the teams' loose files and packaged workbooks into input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from rivalgauge.operators.filters import having
from rivalgauge.operators.inventory import (
    FILE_KEY,
    LITTER,
    LOOSE,
    TEXT_KINDS,
    archive_inventory,
    extract_workbooks,
    file_name,
    file_text,
    parse_workspace_paths,
    loose_inventory,
)
from rivalgauge.plans.layout import error_table, inventory_table
from rivalgauge.session import run_concurrently
from rivalgauge.sources.files import PACKAGE_ENDING, read_tree
from rivalgauge.sources.folders import Folder, Location, resolve_output_folder, stored
from rivalgauge.sources.manifest import read_date_rules_file, read_manifest_file
from rivalgauge.sources.tables import Inputs, read_table, get_table_path

MANIFEST_FILE = "manifest.json"
DATE_RULES_FILE = "date_rules.json"

_SETTINGS_FILES = {
    MANIFEST_FILE: ("export_manifest", read_manifest_file),
    DATE_RULES_FILE: ("date_rules", read_date_rules_file),
}


def import_files(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    from_tree: bool = False,
) -> DataFrame:
    """Ingest loose files and packaged workbooks into input tables and return a full file inventory.

    Files are read from the `loose_files` and `workbook_archives` tables. With `from_tree`, `inputs`
    is a directory with one subdirectory per workspace id, and `.twbx` files are the archives. Any
    `manifest.json` or `date_rules.json` at its root is also loaded into a table.

    Writes `csv_files`, `catalog_files` and `workbooks` to the output folder, which can then serve
    as input to other jobs. A file's folder is its project or label, or empty if it has no folder.
    The raw bytes of all files, including other archive members, are stored in `files/imported`.
    Files that cannot be read as CSV, JSON or a workbook are listed in an error table. A rerun
    overwrites these tables.
    """
    output = resolve_output_folder(spark, output_dir)
    kind = col("kind")
    if from_tree:
        inputs = _load_tree_tables(Folder(spark, inputs), output)
    all_files = loose_inventory(read_table(spark, inputs, "loose_files")).unionByName(
        archive_inventory(read_table(spark, inputs, "workbook_archives"))
    )
    inventory = write_inventory(all_files, output, "imported")
    loose_files = inventory.filter(col("origin") == LOOSE)
    csv_files = loose_files.filter(kind == "csv").select(
        col("source_id").alias("file_id"),
        "workspace_id",
        coalesce("folder", lit("")).alias("project"),
        file_name(),
        file_text().alias("content"),
    )
    catalog_files = loose_files.filter(kind == "catalog").select(
        col("source_id").alias("copy_id"),
        "workspace_id",
        "saved_at",
        file_text().alias("body"),
    )
    tables = {
        "csv_files": csv_files,
        "catalog_files": catalog_files,
        "workbooks": extract_workbooks(inventory).drop("source_id"),
    }
    run_concurrently(
        spark,
        lambda name: get_table_path(output, name).write_table(tables[name]),
        tables,
    )
    return inventory.select(
        *FILE_KEY, "workspace_id", "folder", "kind", file_text().alias("text")
    )


def write_inventory(files: DataFrame, output: Folder, name: str) -> DataFrame:
    """Write the inventory partitioned by kind, omitting the content of junk files.

    Files that cannot be imported are listed in an error table.
    """
    kind = col("kind")
    cleaned_files = files.withColumn("content", when(kind != LITTER, col("content")))
    inventory = inventory_table(output, name).write_table(cleaned_files, "kind")
    rejected_files = inventory.filter(~kind.isin(*TEXT_KINDS.values()))
    rejected_files = rejected_files.select(
        *FILE_KEY, "workspace_id", kind.alias("reason")
    )
    error_table(output, f"files_not_{name}").write_table(rejected_files)
    return inventory


def _load_tree_tables(root: Folder, output: Folder) -> dict[str, DataFrame]:
    """Load a directory tree as the `loose_files` and `workbook_archives` tables.

    Also writes the settings tables and a list of files outside any workspace to `output`.
    """
    for name, (table, reader) in _SETTINGS_FILES.items():
        if (root / name).exists():
            get_table_path(output, table).write_table(reader(root / name))
    files = parse_workspace_paths(stored(read_tree(root)))
    file_path = col("file")
    unassigned_files = files.filter(
        col("workspace_id").isNull() & ~file_path.isin(*_SETTINGS_FILES)
    )
    error_table(output, "files_outside_workspaces").write_table(
        unassigned_files.select(file_path.alias("path"))
    )
    files = having(files, "workspace_id")
    is_archive = file_path.endswith(PACKAGE_ENDING)
    archives = files.filter(is_archive).select("*", file_name())
    return {
        "loose_files": files.filter(~is_archive),
        "workbook_archives": archives.withColumnRenamed("file_id", "archive_id"),
    }
