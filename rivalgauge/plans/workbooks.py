"""Jobs that classify and parse workbooks and extract their dataset dependencies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    inline,
    sort_array,
    when,
)

from rivalgauge.functions.csv_text import csv_header
from rivalgauge.functions.measures import or_zero
from rivalgauge.functions.names import (
    empty_to_null,
    extract_label_month,
    extract_label_project,
    get_export_year_month,
    extract_label_title,
    project_tag,
    infer_project_from_title,
    strip_year_month_prefix,
)
from rivalgauge.operators.catalogs import DATASET_KEY, upsert
from rivalgauge.operators.extracts import filter_csv_files
from rivalgauge.operators.filters import having
from rivalgauge.operators.graphs import trace_to_roots
from rivalgauge.operators.groups import join_summary, latest
from rivalgauge.operators.repointing import FILE_KEY, join_workbooks
from rivalgauge.operators.workbooks import (
    ALL_ELEMENTS,
    SOURCE_COLUMNS,
    SOURCE_DETAILS,
    SOURCES,
    WORKSHEETS,
    captioned_sources,
    match_sources_to_datasets,
    resolve_source_identifiers,
    parse_workbooks,
    with_project_and_stamp,
    worksheet_sources,
)
from rivalgauge.plans.layout import error_table, workbook_table
from rivalgauge.session import checkpoint
from rivalgauge.sources.folders import Folder, Location, resolve_output_folder
from rivalgauge.sources.manifest import expected_keys
from rivalgauge.sources.tables import (
    Inputs,
    read_catalogs,
    read_table,
    read_table_or_empty,
    get_table_path,
)

WORKBOOK_ID_COLUMNS = ("doc_id", "workspace_id", "label", "file_name")


def classify_report(
    spark: SparkSession, inputs: Inputs, output_dir: Location | None = None
) -> DataFrame:
    """Assign new workbooks to a project by title keywords and write them to `workbooks/filed`.

    Workbooks whose label starts with `[` are already classified and are skipped.
    """
    label = col("label")
    classified_df = (
        read_table(spark, inputs, "workbooks")
        .filter(~label.startswith("["))
        .withColumn("project", infer_project_from_title(label))
        .withColumn("label", concat_ws(" ", project_tag(col("project")), label))
    )
    stored_df = workbook_table(
        resolve_output_folder(spark, output_dir), "filed"
    ).write_table(classified_df)
    return stored_df.select(
        "doc_id", "workspace_id", "project", label.alias("filed_label")
    )


def parse_report_label(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Parse each label into its project, title, report month and export year-month."""
    label = col("label")
    return read_table(spark, inputs, "workbooks").select(
        "doc_id",
        extract_label_project(label).alias("project"),
        extract_label_title(label).alias("title"),
        extract_label_month(label).alias("report_month"),
        get_export_year_month(label).alias("data_stamp"),
    )


def shred_xml(
    spark: SparkSession, inputs: Inputs, output_dir: Location | None = None
) -> DataFrame:
    """Flatten all workbook sources, connections, records, filter members and axes into one table.

    Malformed workbooks are written to an error table.
    """
    parsed_df = parse_workbooks(read_table(spark, inputs, "workbooks"), ALL_ELEMENTS)
    outlines_df = _quarantine_malformed(
        parsed_df, resolve_output_folder(spark, output_dir)
    )
    elements_df = outlines_df.select("doc_id", inline("outline.elements"))
    normalized_cols = {name: empty_to_null(col(name)) for name in ("name", "value")}
    return elements_df.withColumns(normalized_cols).withColumnRenamed(
        "holder_pos", "source_pos"
    )


def _quarantine_malformed(parsed_df: DataFrame, output_folder: Folder) -> DataFrame:
    outlines_df = checkpoint(parsed_df.select(*WORKBOOK_ID_COLUMNS, "outline"))
    malformed_df = outlines_df.filter(col("outline").isNull()).select(
        *WORKBOOK_ID_COLUMNS
    )
    error_table(output_folder, "malformed_workbooks").write_table(malformed_df)
    return outlines_df


def _get_expected_sources(parsed_df: DataFrame, inputs: Inputs) -> DataFrame:
    sources_df = with_project_and_stamp(parsed_df).select(
        "doc_id",
        "workspace_id",
        "project",
        "stamp",
        inline(captioned_sources(col("outline"))),
    )
    manifest_df = read_table(parsed_df.sparkSession, inputs, "export_manifest")
    return match_sources_to_datasets(sources_df, expected_keys(manifest_df))


def match_expected_datasets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each workbook's data sources that match a manifest dataset for its month."""
    classified_df = having(
        with_project_and_stamp(read_table(spark, inputs, "workbooks")),
        "project",
        "stamp",
    )
    return _get_expected_sources(
        parse_workbooks(classified_df, SOURCES), inputs
    ).select("doc_id", "source_no", "workspace_id", "project", "dataset_key", "caption")


def source_column_check(
    spark: SparkSession, inputs: Inputs, output_dir: Location | None = None
) -> DataFrame:
    """Validate that new CSV files have the columns dashboards require before swapping sources.

    Returns one row per workbook and manifest dataset from which it reads at least one column. The
    file checked is the one `monthly_snapshot` would catalog, and only its header is parsed.
    `status` is `no_file`, `broken` (a column is missing) or `fits`. Column names must match
    exactly; missing and extra columns are sorted and joined with `|`. Malformed workbooks are
    written to an error table.
    """
    parsed_df = parse_workbooks(read_table(spark, inputs, "workbooks"), SOURCE_COLUMNS)
    sources_df = _get_expected_sources(
        _quarantine_malformed(parsed_df, resolve_output_folder(spark, output_dir)),
        inputs,
    )
    required_columns_df = (
        sources_df.withColumn("column", explode(array_remove("columns.name", "")))
        .groupBy("doc_id", *DATASET_KEY)
        .agg(collect_set("column").alias("read"))
    )
    headers_df = filter_csv_files(read_table(spark, inputs, "csv_files")).select(
        *("workspace_id", "project", "file_name", "file_id"),
        strip_year_month_prefix(col("dataset")).alias("dataset_key"),
        array_remove(coalesce(csv_header(col("content")), array()), "").alias("header"),
    )
    latest_headers_df = latest(headers_df, DATASET_KEY, ["file_name", "file_id"])

    def format_difference(left_col: str, right_col: str) -> Column:
        return array_join(sort_array(array_except(left_col, right_col)), "|")

    missing_columns = format_difference("read", "header")
    status = (
        when(missing_columns.isNull(), "no_file")
        .when(missing_columns != "", "broken")
        .otherwise("fits")
    )
    return join_summary(
        required_columns_df, latest_headers_df, DATASET_KEY, "left"
    ).select(
        *("doc_id", "dataset_key", "workspace_id", "project", "file_name"),
        status.alias("status"),
        missing_columns.alias("missing_columns"),
        format_difference("header", "read").alias("extra_columns"),
    )


def resolve_source_ids(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resolve the connection and object ID of every captioned data source.

    Sources that lack them, such as references inside worksheets, fall back to values found
    elsewhere in the same workbook.
    """
    parsed_df = parse_workbooks(read_table(spark, inputs, "workbooks"), SOURCE_DETAILS)
    return parsed_df.select(
        "doc_id", inline(resolve_source_identifiers(col("outline")))
    )


def template_catalog_refresh(
    spark: SparkSession, inputs: Inputs, output_dir: Location | None = None
) -> DataFrame:
    """Upsert the identifiers used by workbooks into the catalog and write `template_catalog`.

    Only datasets in the manifest are merged. The source with the latest `stamp` takes precedence,
    with ties broken by the latest save time. Workbooks that are malformed or lack a project or
    month are written to an error table.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    merged_df, skipped_df = merge_used_identifiers(
        read_table(spark, inputs, "workbooks"),
        read_table(spark, inputs, "export_manifest"),
        read_table_or_empty(spark, inputs, "template_catalog"),
    )
    error_table(output_folder, "skipped_workbooks").write_table(skipped_df)
    return get_table_path(output_folder, "template_catalog").write_table(merged_df)


def merge_used_identifiers(
    workbooks_df: DataFrame, manifest_df: DataFrame, catalog_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert workbook identifiers and return the merged catalog and the skipped workbooks."""
    parsed_df = parse_workbooks(with_project_and_stamp(workbooks_df), SOURCE_DETAILS)
    resolved_df = checkpoint(
        parsed_df.withColumn(
            "sources", resolve_source_identifiers(col("outline"))
        ).drop("xml", "outline")
    )
    skip_reason = (
        when(col("project").isNull(), "no_project")
        .when(col("stamp").isNull(), "no_month")
        .when(col("sources").isNull(), "malformed")
    )
    skipped_df = having(
        resolved_df.select(*WORKBOOK_ID_COLUMNS, skip_reason.alias("reason")), "reason"
    )

    sources_df = resolved_df.withColumnRenamed("file_name", "twb_file").select(
        "*", inline("sources")
    )
    order_cols = ["stamp", "saved_at", "doc_id", "source_no"]
    return (
        upsert(
            catalog_df,
            match_sources_to_datasets(sources_df, expected_keys(manifest_df)),
            order_cols,
        ),
        skipped_df,
    )


def missing_dataset_impact(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the worksheets that would show stale data for each undelivered dataset.

    Only workbooks referenced by a missing dataset are parsed.
    """
    template_df, current_df = read_catalogs(spark, inputs)
    missing_df = template_df.join(current_df, list(DATASET_KEY), "left_anti")
    workbooks_df = read_table(spark, inputs, "workbooks")
    affected_df = join_workbooks(missing_df.select(*FILE_KEY).distinct(), workbooks_df)
    source_refs = worksheet_sources(col("outline")).alias("uses")
    parsed_df = checkpoint(
        having(parse_workbooks(affected_df, WORKSHEETS), "outline").select(
            *FILE_KEY, source_refs
        )
    )
    workbook_counts_df = parsed_df.groupBy(*FILE_KEY).agg(
        count("*").alias("workbook_count")
    )
    source_usage_df = (
        parsed_df.select(*FILE_KEY, inline("uses"))
        .groupBy(*FILE_KEY, "federated_name")
        .agg(
            count("*").alias("worksheet_count"), collect_set("worksheet").alias("names")
        )
    )
    return (
        missing_df.transform(join_summary, workbook_counts_df, FILE_KEY, "left")
        .transform(join_summary, source_usage_df, [*FILE_KEY, "federated_name"], "left")
        .select(
            *DATASET_KEY,
            or_zero("workbook_count").alias("workbook_count"),
            or_zero("worksheet_count").alias("worksheet_count"),
            concat_ws("|", sort_array("names")).alias("worksheet_names"),
        )
    )


def workbook_lineage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each workbook's root template, lineage depth and descendant count.

    All three are null when the lineage contains a cycle.
    """
    edges_df = read_table(spark, inputs, "workbooks").select("doc_id", "copied_from")
    lineage_df = trace_to_roots(edges_df.toDF("node", "parent"))
    return lineage_df.withColumnsRenamed({"node": "doc_id", "root": "root_id"})
