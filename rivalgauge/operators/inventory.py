"""Inventory of the teams' files: one row per loose file or archive member, classified by kind."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    is_valid_utf8,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
    xxhash64,
)

from rivalgauge.functions.names import (
    CSV_EXTENSION,
    empty_to_null,
    project_tag,
    infer_project_from_title,
)
from rivalgauge.operators.groups import with_rank
from rivalgauge.sources.files import PACKAGE_ENDING, WORKBOOK_ENDING, unzip

FILE_KEY = ("origin", "source_id", "path")
LOOSE, ARCHIVE = "loose", "archive"
DAMAGED = "damaged"
LITTER = "litter"
WORKBOOK = "workbook"
TEXT_KINDS = {CSV_EXTENSION: "csv", ".json": "catalog", WORKBOOK_ENDING: WORKBOOK}

# Metadata files that macOS leaves in folders and archives.
_JUNK_PATH_PATTERN = r"(^|/)(\.DS_Store\z|__MACOSX/)"


def loose_inventory(loose_files_df: DataFrame) -> DataFrame:
    """Build the inventory of loose files, using each file's parent directory name as `folder`."""
    return _build_inventory(
        loose_files_df, LOOSE, "file_id", empty_to_null(_innermost_folder())
    )


def parse_workspace_paths(listing_df: DataFrame) -> DataFrame:
    """Split each `path` into a `workspace_id` (null if absent) and a workspace-relative path.

    The full path is kept as `file`, and its hash becomes the `file_id`.
    """
    return listing_df.withColumns(
        {
            "file": col("path"),
            "file_id": xxhash64("path"),
            "workspace_id": regexp_extract("path", "^([0-9]+)/", 1).try_cast("bigint"),
            "path": regexp_replace("path", "^[0-9]+/", ""),
        }
    )


def csv_listing(listing_df: DataFrame) -> DataFrame:
    """Return the workspaces' CSV files from a directory listing, named as they would be on import."""
    path = col("path")
    project = _innermost_folder().alias("project")
    files_df = parse_workspace_paths(listing_df).filter(col("workspace_id").isNotNull())
    return files_df.filter(
        path.endswith(CSV_EXTENSION) & ~path.rlike(_JUNK_PATH_PATTERN)
    ).select("file_id", "workspace_id", project, file_name(), "file", "size")


def _innermost_folder() -> Column:
    return regexp_extract("path", r"([^/]+)/+[^/]*\z", 1)


def archive_folder() -> Column:
    """Derive the folder name `[project] title` from an archive's file name."""
    title = regexp_replace("file_name", rf"\{PACKAGE_ENDING}\z", "")
    return concat_ws(" ", project_tag(infer_project_from_title(title)), title)


def archive_inventory(archives_df: DataFrame) -> DataFrame:
    """Build the inventory of archive members, deriving `folder` from the archive's title.

    A corrupt archive yields one row of kind `damaged`, with its own file name as the path.
    """
    return _build_inventory(
        unzip(archives_df), ARCHIVE, "archive_id", archive_folder(), col("file_name")
    )


def _build_inventory(
    files_df: DataFrame,
    origin: str,
    source_id_col: str,
    folder: Column,
    *fallback_path: Column,
) -> DataFrame:
    path = col("path")
    extension_kind = coalesce(
        *(when(path.endswith(ext), kind) for ext, kind in TEXT_KINDS.items())
    )
    kind = (
        when(path.isNull(), DAMAGED)
        .when(path.rlike(_JUNK_PATH_PATTERN), LITTER)
        .when(extension_kind.isNull(), "other")
        .when(is_valid_utf8(col("content").cast("string")), extension_kind)
        .otherwise("undecodable")
    )
    return files_df.select(
        lit(origin).alias("origin"),
        col(source_id_col).alias("source_id"),
        coalesce(path, *fallback_path).alias("path"),
        "workspace_id",
        folder.alias("folder"),
        "saved_at",
        "content",
        kind.alias("kind"),
    )


def file_text() -> Column:
    """Decode a text file's content, stripping one leading byte-order mark. Null for other kinds."""
    text = regexp_replace(col("content").cast("string"), "^\ufeff", "")
    return when(col("kind").isin(*TEXT_KINDS.values()), text)


def file_name() -> Column:
    """Return the last segment of a file's path."""
    return substring_index("path", "/", -1).alias("file_name")


def extract_workbooks(inventory_df: DataFrame) -> DataFrame:
    """Build the workbooks table from the inventory, including each workbook's `source_id`.

    IDs are assigned in order of origin, source and path. Only these keys are sorted, not the file
    contents.
    """
    workbooks_df = inventory_df.filter(col("kind") == WORKBOOK)
    ranked_keys_df = with_rank(workbooks_df.select(*FILE_KEY), [], FILE_KEY)
    return workbooks_df.join(ranked_keys_df, list(FILE_KEY)).select(
        col("rank").cast("bigint").alias("doc_id"),
        "workspace_id",
        coalesce("folder", lit("")).alias("label"),
        file_name(),
        "saved_at",
        lit(None).cast("bigint").alias("copied_from"),
        file_text().alias("xml"),
        "source_id",
    )
