"""The steps of a dashboard refresh."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from rivalgauge.functions import dates, names
from rivalgauge.functions.csv_text import csv_header
from rivalgauge.operators.catalogs import (
    DATASET_KEY,
    PROJECT_KEY,
    match_summary,
    build_reconciliation_actions,
    workspace_matches,
)
from rivalgauge.operators.extracts import (
    DATASET,
    RULE_KEY,
    filter_csv_files,
    join_date_rules,
)
from rivalgauge.operators.filters import having
from rivalgauge.operators.groups import join_summary
from rivalgauge.operators.repointing import (
    change_sets,
    changed_identifiers,
    first_pairs,
    longest_first,
    replace_identifiers,
)
from rivalgauge.periods import HISTORY_MONTHS
from rivalgauge.plans.catalogs import report_calendar
from rivalgauge.plans.layout import actions_table, comparison_table
from rivalgauge.plans.workbook_edits import repoint, write_repointed
from rivalgauge.plans.workbooks import (
    merge_used_identifiers,
    resolve_source_ids,
    template_catalog_refresh,
)
from rivalgauge.settings import IDENTIFIER_SALT
from rivalgauge.sources.folders import Location, resolve_output_folder
from rivalgauge.sources.tables import (
    Inputs,
    read_catalogs,
    read_table,
    read_table_or_empty,
)


def stamp_dataset_name(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build each project's dataset names from manifest patterns and its workspace's month stamp."""
    projects = read_table(spark, inputs, "csv_files").select(*PROJECT_KEY).distinct()
    stamps = having(report_calendar(spark, inputs), "stamp").select(
        "workspace_id", "stamp"
    )
    patterns = read_table(spark, inputs, "export_manifest").select(
        col("folder").alias("project"),
        explode("queries.filename_pattern").alias("pattern"),
    )
    dataset_name = names.format_dataset_name(col("pattern"), col("stamp")).alias(
        "dataset"
    )
    project_stamps = join_summary(projects, stamps, ["workspace_id"])
    return project_stamps.join(patterns, "project").select(
        *PROJECT_KEY, "pattern", dataset_name
    )


def match_date_rules(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the CSV columns that match a date rule, based only on the headers."""
    files = filter_csv_files(read_table(spark, inputs, "csv_files"))
    columns = files.select(
        *DATASET, explode(csv_header(col("content"))).alias("column_name")
    )
    return join_date_rules(
        columns.distinct(), read_table(spark, inputs, "date_rules"), RULE_KEY
    )


def surrogate_ids(
    spark: SparkSession, inputs: Inputs, salt: str = IDENTIFIER_SALT
) -> DataFrame:
    """Generate the surrogate IDs that each CSV file would get if published with `salt`."""
    id_columns = names.surrogate_ids(
        col("file_name"), *map(col, PROJECT_KEY), salt=salt
    )
    files = filter_csv_files(read_table(spark, inputs, "csv_files"))
    return files.select("file_id", *PROJECT_KEY, "file_name").withColumns(id_columns)


def shift_month(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Derive the previous, data and axis origin months from each workbook's report month."""
    offsets = {"previous_month": -1, "data_month": 1, "origin_month": -HISTORY_MONTHS}
    return (
        read_table(spark, inputs, "workbooks")
        .select("doc_id", names.extract_label_month(col("label")).alias("month"))
        .withColumns(
            {
                name: dates.shift_month("month", offset)
                for name, offset in offsets.items()
            }
        )
    )


def resolve_connection(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resolve the text file connection for each captioned data source."""
    return resolve_source_ids(spark, inputs).drop("federated_name", "object_id")


def resolve_object_id(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resolve the object ID that each captioned data source's columns belong to."""
    return resolve_source_ids(spark, inputs).drop("federated_name", "textscan_name")


def common_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the keys of datasets present in both catalogs; a refresh can only repoint these."""
    template, current = read_catalogs(spark, inputs)
    return template.select(*DATASET_KEY).intersect(current.select(*DATASET_KEY))


def all_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the distinct keys of datasets present in either catalog."""
    template, current = read_catalogs(spark, inputs)
    return template.select(*DATASET_KEY).union(current.select(*DATASET_KEY)).distinct()


def distinct_pairs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Deduplicate replacement pairs per workbook file, keeping their first change set position."""
    return first_pairs(change_sets(changed_identifiers(*read_catalogs(spark, inputs))))


def catalog_refresh(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    projects: Sequence[str] | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Refresh the template catalog and repoint the workbooks to the latest published datasets.

    Intended for workbooks edited since a refresh; it does not publish datasets or advance the
    month. Writes the template catalog, its comparison with the current catalog, the reconciliation
    actions and then the workbooks. Only workbooks in `projects` (default: all) are modified. With
    `dry_run`, returns the same rows without writing to the output folder.
    """
    output = resolve_output_folder(spark, output_dir)
    workbooks = read_table(spark, inputs, "workbooks")
    current = read_table(spark, inputs, "current_catalog")
    if dry_run:
        existing_template = read_table_or_empty(spark, inputs, "template_catalog")
        manifest = read_table(spark, inputs, "export_manifest")
        template, _ = merge_used_identifiers(workbooks, manifest, existing_template)
        rules = changed_identifiers(template, current, projects)
        repointed = replace_identifiers(workbooks, rules, longest_first())
    else:
        template = template_catalog_refresh(spark, inputs, output.path)
        comparison_table(output).write_table(match_summary(template, current))
        actions_table(output).write_table(
            build_reconciliation_actions(template, current)
        )
        rules = changed_identifiers(template, current, projects)
        repointed = write_repointed(repoint(workbooks, rules, output), output)
    match_status = workspace_matches(template, current).withColumnRenamed(
        "all_match", "catalogs_match"
    )
    return join_summary(repointed, match_status, ["workspace_id"], "left").select(
        "doc_id", "workspace_id", "catalogs_match", "rules", "hits", "xml"
    )
