"""Jobs that publish monthly datasets, and compare and merge their catalogs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_format,
    format_string,
    lit,
    when,
)

from rivalgauge.functions.dates import (
    MONTH_FORMAT,
    YEAR_MONTH_FORMAT,
    format_axis_origin,
    parse_compact_month_prefix,
    shift_month,
)
from rivalgauge.functions.names import (
    extract_caption_year_month,
    has_suffix,
    strip_year_month_prefix,
)
from rivalgauge.operators.catalog_copies import (
    COPY_ORDER,
    serialize_catalog,
    explode_copies,
    parse_copies,
    unreadable_copies,
    versions,
)
from rivalgauge.operators.catalogs import (
    DATASET_KEY,
    IDENTIFIERS,
    TEMPLATE_FIELDS,
    build_catalog_from_files,
    match_summary,
    filter_unmatched_keys,
    presence,
    build_reconciliation_actions,
    upsert,
)
from rivalgauge.operators.extracts import filter_csv_files
from rivalgauge.operators.groups import join_summary
from rivalgauge.operators.repointing import (
    FILE_KEY,
    PAIR,
    change_sets,
    changed_identifiers,
    first_pairs,
)
from rivalgauge.periods import HISTORY_MONTHS, RECENT_MONTHS, RunCalendar
from rivalgauge.plans.layout import CSV_FILES, error_table, month_snapshot
from rivalgauge.session import checkpoint
from rivalgauge.settings import IDENTIFIER_SALT, RUN_DATE
from rivalgauge.sources.files import write_files
from rivalgauge.sources.folders import Folder, Location, resolve_output_folder
from rivalgauge.sources.tables import (
    Inputs,
    read_catalogs,
    read_table,
    read_table_or_empty,
    get_table_path,
)


def monthly_snapshot(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    run_date: date = RUN_DATE,
    salt: str = IDENTIFIER_SALT,
) -> DataFrame:
    """Publish all CSV files under the run month and write the `current_catalog` table.

    Other months are unchanged. Every dataset gets new identifiers, derived from `salt` and the
    file's location. Files are stored as rows of one table, and `file_path` references a row as
    `<table>#<file_id>`, relative to the output folder. A rerun publishes a new table and keeps
    the old one, so readers of an earlier catalog can still resolve its files.
    """
    files = read_table(spark, inputs, "csv_files")
    return publish_files(
        files, resolve_output_folder(spark, output_dir), RunCalendar(run_date), salt
    )


def publish_files(
    files: DataFrame,
    output: Folder,
    calendar: RunCalendar,
    salt: str,
    *other_parts: str,
) -> DataFrame:
    """Publish the CSV files together with the month's `other_parts`, and write their catalog."""
    snapshot = month_snapshot(output, calendar)
    files = filter_csv_files(files).drop("dataset")
    with snapshot.drafting(CSV_FILES) as table:
        path = concat(
            lit(f"{table.relative_to(output)}#"), col("file_id").cast("string")
        )
        published = table.write_table(files.withColumn("file_path", path))
    snapshot.publish(CSV_FILES, *other_parts)
    catalog = build_catalog_from_files(published, calendar.period, salt, "file_id")
    return get_table_path(output, "current_catalog").write_table(catalog)


def report_calendar(
    spark: SparkSession, inputs: Inputs, project: str = "market_share"
) -> DataFrame:
    """Derive each workspace's report month and windows from the latest file month in `project`."""
    file_month = when(
        col("project") == project, parse_compact_month_prefix(col("file_name"))
    )
    report_month = shift_month("run_month", -1)
    window_start = shift_month(report_month, -HISTORY_MONTHS)
    months = [
        date_format(shift_month(report_month, offset), MONTH_FORMAT)
        for offset in range(1 - RECENT_MONTHS, 1)
    ]
    return (
        read_table(spark, inputs, "csv_files")
        .groupBy("workspace_id")
        .agg(F.max(file_month).alias("run_month"))
        .select(
            "workspace_id",
            date_format("run_month", YEAR_MONTH_FORMAT).alias("stamp"),
            months[-1].alias("report_month"),
            when(report_month.isNotNull(), concat_ws(",", *months)).alias(
                "recent_months"
            ),
            window_start.alias("window_start"),
            report_month.alias("window_end"),
            format_axis_origin(window_start).alias("major_origin"),
        )
    )


def parse_dataset_name(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Split each template caption into its year-month prefix and name, and flag any suffix."""
    caption = col("caption")
    return read_table(spark, inputs, "template_catalog").select(
        *DATASET_KEY,
        extract_caption_year_month(caption).alias("stamp"),
        strip_year_month_prefix(caption).alias("name"),
        has_suffix(caption, col("dataset_key")).alias("has_suffix"),
    )


def catalog_presence(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return every dataset key with flags for its presence in the template and current catalogs."""
    return presence(*read_catalogs(spark, inputs)).drop("caption")


def catalog_diff(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the current catalog's missing and extra datasets relative to the template."""
    keys = presence(*read_catalogs(spark, inputs))
    return filter_unmatched_keys(keys).select(*DATASET_KEY, "side", "caption")


def catalog_match_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report whether each project and workspace has exactly the datasets its workbooks expect."""
    return match_summary(*read_catalogs(spark, inputs))


def reconcile_actions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the additions and removals that align each current catalog with its template."""
    return build_reconciliation_actions(*read_catalogs(spark, inputs))


def catalog_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List identifier changes per workbook file in order; `first_seen` is false for duplicates."""
    changes = change_sets(changed_identifiers(*read_catalogs(spark, inputs)))
    first_seen = (col("ord") == col("first_ord")).alias("first_seen")
    return join_summary(changes, first_pairs(changes), [*FILE_KEY, *PAIR]).select(
        *DATASET_KEY, "field", "twb_file", "ord", *PAIR, first_seen
    )


def _parse_copies_and_write_errors(inputs: Inputs, output: Folder) -> DataFrame:
    copies = checkpoint(parse_copies(read_table(output.spark, inputs, "catalog_files")))
    error_table(output, "unreadable_copies").write_table(unreadable_copies(copies))
    return copies


def catalog_scan(
    spark: SparkSession, inputs: Inputs, output_dir: Location | None = None
) -> DataFrame:
    """Flatten the saved catalog copies into one table. Unreadable copies go to an error table."""
    copies = _parse_copies_and_write_errors(
        inputs, resolve_output_folder(spark, output_dir)
    )
    return explode_copies(copies, "copy_id", empty_projects=True)


def catalog_json_export(
    spark: SparkSession, inputs: Inputs, output_dir: Location | None = None
) -> DataFrame:
    """Export both catalogs of each workspace as JSON, the format that teams edit and exchange.

    Documents are keyed by project and dataset, as `catalog_scan` expects. The `catalogs` folder
    is overwritten with `<workspace>/template_metadata.json` and `current_metadata.json`.
    """

    def build_documents(name: str, *fields: str) -> DataFrame:
        return serialize_catalog(
            read_table(spark, inputs, f"{name}_catalog"), fields
        ).select(
            "workspace_id",
            lit(name).alias("catalog"),
            lit(f"{name}_metadata.json").alias("file_name"),
            *("projects", "datasets", "body"),
        )

    template = build_documents("template", *TEMPLATE_FIELDS)
    documents = checkpoint(
        template.union(
            build_documents("current", *IDENTIFIERS, "file_type", "file_path")
        )
    )
    output_path = format_string("%d/%s", "workspace_id", "file_name")
    files = documents.withColumns(
        {"file": output_path, "content": col("body").cast("binary")}
    )
    write_files(files, resolve_output_folder(spark, output_dir) / "catalogs")
    return documents


def catalog_upsert(
    spark: SparkSession, inputs: Inputs, output_dir: Location | None = None
) -> DataFrame:
    """Upsert entries from saved copies into the stored catalog and write `template_catalog`.

    An entry is rejected if its year-month prefix is older than the stored one. With an equal
    prefix, it is accepted only if its caption has a suffix (marking a later copy) or the stored
    entry has no object ID. Among accepted entries, the most recently saved is kept.
    """
    output = resolve_output_folder(spark, output_dir)
    candidates = explode_copies(
        _parse_copies_and_write_errors(inputs, output), *COPY_ORDER
    )
    stored = read_table_or_empty(spark, inputs, "template_catalog")
    return get_table_path(output, "template_catalog").write_table(
        upsert(stored, candidates, COPY_ORDER)
    )


def catalog_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build an SCD Type 2 history of each dataset's identifiers from the saved catalog copies."""
    return versions(parse_copies(read_table(spark, inputs, "catalog_files")))
