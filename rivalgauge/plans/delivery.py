"""Delivery jobs that verify dashboards and package them with their data files."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    format_string,
    inline,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from rivalgauge.functions.names import (
    CSV_EXTENSION,
    empty_to_null,
    extract_label_project,
    extract_label_title,
)
from rivalgauge.functions.xml_text import ElementSelector
from rivalgauge.operators.filters import having
from rivalgauge.operators.groups import latest
from rivalgauge.operators.inventory import (
    DAMAGED,
    LITTER,
    archive_inventory,
    extract_workbooks,
)
from rivalgauge.operators.month_roll import stale_elements
from rivalgauge.operators.workbooks import TEXT_CONNECTION, parse_workbooks
from rivalgauge.periods import RunCalendar
from rivalgauge.plans.files import write_inventory
from rivalgauge.plans.layout import error_table, inventory_table, workbook_table
from rivalgauge.plans.monthly import REFRESH_STAGES, MonthlyRun, dashboard_refresh
from rivalgauge.session import checkpoint
from rivalgauge.settings import IDENTIFIER_SALT, RUN_DATE
from rivalgauge.sources.csv_datasets import read_csv_chunks
from rivalgauge.sources.files import (
    PACKAGE_ENDING,
    normalize_member_path,
    file_name_error,
    sanitize_file_name,
    write_archives,
    encode_xml,
)
from rivalgauge.sources.folders import Folder, Location, resolve_output_folder
from rivalgauge.sources.tables import (
    SCHEMAS,
    Inputs,
    local_table,
    read_table,
    override_tables,
)

_CONNECTIONS = {
    "connections": ElementSelector(
        "//connection", kind="@class", folder="@directory", file="@filename"
    )
}
_FILE_KEY = ["workspace_id", "project", "file_name"]
_MEMBER_KEY = ["package_id", "path"]

# Priorities for resolving path conflicts within a package. The lowest value takes precedence.
_WORKBOOK, _NEW_DATA, _OLD_MEMBER, _MISSING = range(4)

# Paths with a root, a drive letter or a `..` segment would be extracted outside the package.
_PATH_TRAVERSAL_PATTERN = r"^[/\\]|:|(^|[/\\])\.\.([/\\]|\z)"
_REDUNDANT_SEGMENTS_PATTERN = r"^(\./+)+|(?<=/)(\.?/)+"


def refresh_verification(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    run_date: date = RUN_DATE,
    refresh: bool = True,
) -> DataFrame:
    """List the data sources, month filters and time axes that still reference another month.

    Runs `dashboard_refresh` first if `refresh` is true; otherwise checks the input workbooks.
    Unlike the month rollover, the check also covers dashboard elements. The check itself is
    read-only, and a fully refreshed workbook produces no rows.
    """
    if refresh:
        workbooks = dashboard_refresh(spark, inputs, output_dir, run_date)
    else:
        workbooks = read_table(spark, inputs, "workbooks")
    return stale_elements(workbooks, RunCalendar(run_date))


def workbook_packages(
    spark: SparkSession, inputs: Inputs, output_dir: Location | None = None
) -> DataFrame:
    """Package each well-formed workbook with the CSV files it references, and count missing files.

    Uses the refreshed workbooks and published files in the output folder if a run produced them;
    otherwise uses the input workbooks and `csv_files`. Files are looked up by name within the
    workbook's workspace and project, and stored at the path the workbook expects. Each package is
    written to its `package_path`, `packages/<workspace>/<doc_id>/<title>.twbx`. `members` lists
    its sorted paths, joined by `|`. A package that cannot be written has a null path and is
    recorded in an error table.
    """
    output = resolve_output_folder(spark, output_dir)
    refreshed = workbook_table(output, "refreshed").last_complete()
    if refreshed.exists():
        workbooks = refreshed.read_table()
        file_chunks = _read_published_files(output)
    else:
        workbooks = read_table(spark, inputs, "workbooks")
        file_chunks = _files_as_single_chunks(read_table(spark, inputs, "csv_files"))
    metadata = _with_file_references(
        workbooks.withColumn("package_id", col("doc_id")), _loose_file_reference
    )
    name_cols = {
        "path": sanitize_file_name("file_name"),
        "title": sanitize_file_name(extract_label_title(col("label"))),
    }
    metadata = having(metadata, "wishes").withColumns(name_cols)
    return _write_packages(metadata, workbooks, file_chunks, output).withColumnRenamed(
        "package_id", "doc_id"
    )


def template_delivery_run(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    run_date: date = RUN_DATE,
    salt: str = IDENTIFIER_SALT,
    projects: Sequence[str] | None = None,
    only: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Refresh last month's packaged dashboards for this month and report each archive's status.

    The `unpack` stage extracts each archive's top-level workbooks, then the `dashboard_refresh`
    stages run. All stages share the same resume and stop behavior. Finally, the `packages` stage
    rebuilds each archive under its own title, with the CSV files its workbooks reference and all
    other members except OS junk files. An archive's `status` is `packed`, `no_workbook`,
    `damaged`, or `failed` if it cannot be written. Write errors are recorded in
    `errors/unwritten_packages` and do not block other archives.
    """
    output = resolve_output_folder(spark, output_dir)
    calendar = RunCalendar(run_date)
    run = MonthlyRun(spark, inputs, output, calendar, salt, projects)
    unpacked = _unpacked_table(output)
    archives = read_table(spark, inputs, "workbook_archives")

    def unpack() -> DataFrame:
        members = write_inventory(archive_inventory(archives), output, "unpacked")
        return unpacked.write_table(
            extract_workbooks(members.filter(~col("path").contains("/")))
        )

    def run_on_unpacked(stage: Callable[[MonthlyRun], DataFrame]) -> DataFrame:
        workbooks = unpacked.read_table()
        return stage(
            replace(run, inputs=override_tables(spark, inputs, workbooks=workbooks))
        )

    stages = {"unpack": unpack}
    for name, stage in REFRESH_STAGES.items():
        reads_workbooks = name in ("template", "workbooks")
        stages[name] = (
            partial(run_on_unpacked, stage) if reads_workbooks else partial(stage, run)
        )
    stages["packages"] = lambda: _repack(
        archives, read_table(spark, inputs, "csv_files"), output
    )
    return run.resume("delivery", stages, only, stop_after)


def _unpacked_table(output: Folder) -> Folder:
    return workbook_table(output, "unpacked")


def _repack(archives: DataFrame, csv_files: DataFrame, output: Folder) -> DataFrame:
    kind = col("kind")
    package_id = col("source_id").alias("package_id")
    inventory = inventory_table(output, "unpacked").read_table(
        archive_inventory(archives).schema
    )
    doc_to_package = _unpacked_table(output).read_table().select("doc_id", package_id)
    workbooks = workbook_table(output, "refreshed").read_table()
    metadata = _with_file_references(workbooks, _packaged_file_reference).join(
        doc_to_package, "doc_id"
    )
    metadata = metadata.withColumns(
        {"path": col("file_name"), "title": extract_label_title(col("label"))}
    )
    existing_members = inventory.filter(
        ~kind.isin(LITTER, DAMAGED) & (col("path") != "")
    ).select("*", package_id)
    packages = _write_packages(
        metadata,
        workbooks,
        _files_as_single_chunks(csv_files),
        output,
        existing_members,
    )

    edit_cols = "hits", "axis_updated", "filters_updated"
    edit_totals = metadata.groupBy("package_id").agg(
        *(F.sum(name).alias(name) for name in edit_cols)
    )
    inventory_stats = inventory.groupBy(package_id).agg(
        count_if(kind == LITTER).alias("litter_removed"),
        bool_or(kind == DAMAGED).alias("is_damaged"),
    )
    is_packed = col("package_path").isNotNull()
    status = (
        when(is_packed, "packed")
        .when(col("package_name").isNotNull(), "failed")
        .when(col("is_damaged"), DAMAGED)
        .otherwise("no_workbook")
    )
    summary_cols = (
        "package_name",
        "package_path",
        "members",
        "missing_files",
        "litter_removed",
        *edit_cols,
    )
    return (
        archives.select(col("archive_id").alias("package_id"), "workspace_id")
        .join(
            packages.drop("workspace_id").join(edit_totals, "package_id"),
            "package_id",
            "left",
        )
        .join(inventory_stats, "package_id", "left")
        .select(
            col("package_id").alias("archive_id"),
            "workspace_id",
            status.alias("status"),
            *(when(is_packed, col(name)).alias(name) for name in summary_cols),
        )
    )


def _files_as_single_chunks(csv_files: DataFrame) -> DataFrame:
    """Return one chunk per file, deduplicating on `_FILE_KEY` by keeping the highest `file_id`."""
    latest_files = latest(
        csv_files.select(*_FILE_KEY, "file_id"), _FILE_KEY, ["file_id"]
    )
    return csv_files.join(latest_files, "file_id", "left_semi").select(
        *_FILE_KEY,
        lit(None).cast("string").alias("piece"),
        col("content").cast("binary"),
    )


def _read_published_files(output: Folder) -> DataFrame:
    """Read the chunks of the files referenced by the current catalog in `output`.

    Catalog paths point to rows of a single table or to the manifest's few exported datasets, so
    the distinct locations are safe to collect on the driver.
    """
    catalog = read_table(output.spark, output.path, "current_catalog")
    path = col("file_path")
    chunk_dfs = [
        _files_as_single_chunks(local_table(output.spark, [], SCHEMAS["csv_files"]))
    ]
    for (location,) in (
        catalog.select(regexp_replace(path, r"#-?\d+\z", "")).distinct().collect()
    ):
        folder = Folder(output.spark, f"{output.path}/{location}")
        if location.endswith(CSV_EXTENSION):
            entries = catalog.withColumn(
                "file_name", concat("caption", lit(CSV_EXTENSION))
            )
            chunks = read_csv_chunks(folder).withColumn("file_path", lit(location))
            chunk_dfs.append(
                entries.join(chunks, "file_path").select(chunk_dfs[0].columns)
            )
        else:
            chunk_dfs.append(_files_as_single_chunks(folder.read_table()))
    return reduce(DataFrame.unionByName, chunk_dfs)


def _loose_file_reference(path: Column, file_name: Column) -> Column:
    """Build a file reference at the path that a standalone workbook expects.

    `file_name` is null if the path escapes the workbook's folder, so the file is not packaged.
    """
    path = regexp_replace(path, _REDUNDANT_SEGMENTS_PATTERN, "")
    safe_file_name = when(~path.rlike(_PATH_TRAVERSAL_PATTERN), file_name)
    return struct(path.alias("path"), safe_file_name.alias("file_name"))


def _packaged_file_reference(path: Column, file_name: Column) -> Column:
    """Build a packaged workbook's file reference, normalizing its path like an archive member's."""
    return struct(
        normalize_member_path(path).alias("path"), file_name.alias("file_name")
    )


def _with_file_references(
    workbooks: DataFrame, build_reference: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace `xml` with `wishes`, its connections' file references (null for malformed XML)."""

    def get_reference(connection: Column) -> Column:
        path = concat_ws("/", empty_to_null(connection["folder"]), connection["file"])
        references_file = (connection["kind"] == TEXT_CONNECTION) & (
            connection["file"] != ""
        )
        return when(references_file, build_reference(path, connection["file"]))

    file_refs = array_distinct(
        array_compact(transform("outline.connections", get_reference))
    )
    parsed = parse_workbooks(workbooks, _CONNECTIONS).withColumn("wishes", file_refs)
    return checkpoint(parsed.drop("xml", "outline"))


def _build_member_candidates(
    metadata: DataFrame,
    workbooks: DataFrame,
    file_chunks: DataFrame,
    *existing_members: DataFrame,
) -> DataFrame:
    """Return every candidate for a package `path` with its priority (`claim`) and any `content`."""
    project = extract_label_project(col("label")).alias("project")
    file_refs = metadata.select("package_id", "workspace_id", project, inline("wishes"))
    matched_refs = latest(
        file_refs.join(file_chunks, _FILE_KEY, "left_semi"), _MEMBER_KEY, ["file_name"]
    )
    workbook_members = metadata.join(
        workbooks.select("doc_id", encode_xml("xml").alias("content")), "doc_id"
    )

    def to_candidates(df: DataFrame, priority: int) -> DataFrame:
        available_cols = [
            name for name in (*_MEMBER_KEY, "piece", "content") if name in df.columns
        ]
        return df.select(*available_cols, lit(priority).alias("claim"))

    candidates = [
        to_candidates(workbook_members, _WORKBOOK),
        to_candidates(matched_refs.join(file_chunks, _FILE_KEY), _NEW_DATA),
    ]
    candidates += [
        to_candidates(file_refs, _MISSING),
        *(to_candidates(members, _OLD_MEMBER) for members in existing_members),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), candidates)


def _write_packages(
    metadata: DataFrame,
    workbooks: DataFrame,
    file_chunks: DataFrame,
    output: Folder,
    *existing_members: DataFrame,
) -> DataFrame:
    """Write one archive per `package_id` in `metadata`, record errors and summarize each package.

    Path conflicts are resolved on names alone, so file contents are shuffled only for the write.
    """
    candidates = _build_member_candidates(
        metadata, workbooks, file_chunks, *existing_members
    )
    package_name = concat("title", lit(PACKAGE_ENDING)).alias("package_name")
    packages = metadata.select("package_id", "workspace_id", package_name).distinct()
    output_path = format_string(
        "%d/%d/%s", "workspace_id", "package_id", "package_name"
    )
    selected_members = candidates.groupBy(_MEMBER_KEY).agg(
        F.min("claim").alias("claim")
    )
    members = checkpoint(
        selected_members.join(packages.withColumn("file", output_path), "package_id")
    )

    is_missing = col("claim") == _MISSING
    name_error = file_name_error(col("package_name"))
    member_chunks = candidates.join(
        members.filter(~is_missing & name_error.isNull()), [*_MEMBER_KEY, "claim"]
    )
    failures = write_archives(member_chunks, output / "packages")
    missing_files = members.filter(is_missing).select(*packages.columns, "path")
    error_table(output, "missing_package_files").write_table(missing_files)

    member_paths = sort_array(collect_list(when(~is_missing, col("path"))))
    package_stats = members.groupBy(*packages.columns, "file").agg(
        array_join(member_paths, "|").alias("members"),
        count_if(col("claim") == _NEW_DATA).alias("data_files"),
        count_if(is_missing).alias("missing_files"),
    )
    error = coalesce(name_error, "error")
    summary = package_stats.join(failures, "file", "left").select(
        *packages.columns,
        when(error.isNull(), concat(lit("packages/"), "file")).alias("package_path"),
        *("members", "data_files", "missing_files"),
        error.alias("error"),
    )
    summary = workbook_table(output, "packages").write_table(summary)
    failed_packages = having(summary, "error").select(*packages.columns, "error")
    error_table(output, "unwritten_packages").write_table(failed_packages)
    return summary.drop("error")
