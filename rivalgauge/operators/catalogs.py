"""Compare dataset catalogs and upsert new entries into a stored catalog.

A catalog has one row per workspace, project and dataset key, with the four identifiers that
workbooks use to reference the dataset. The template catalog describes the datasets used by last
month's workbooks, and the current catalog describes this month's files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from rivalgauge.functions.names import (
    extract_caption_year_month,
    empty_to_null,
    file_caption,
    has_suffix,
    surrogate_ids,
    strip_year_month_prefix,
)
from rivalgauge.operators.groups import join_summary, latest

PROJECT_KEY = ("workspace_id", "project")
DATASET_KEY = (*PROJECT_KEY, "dataset_key")
IDENTIFIERS = ("caption", "federated_name", "textscan_name", "object_id")
TEMPLATE_FIELDS = (*IDENTIFIERS, "twb_file")


def presence(template_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return every key in either catalog, with `in_template`, `in_current` and `caption`."""

    def with_presence_flag(catalog_df: DataFrame, side: str) -> DataFrame:
        caption = col("caption").alias(f"{side}_caption")
        flag = lit(True).alias(f"in_{side}")
        return catalog_df.select(*DATASET_KEY, caption, flag)

    joined_df = with_presence_flag(template_df, "template").join(
        with_presence_flag(current_df, "current"), list(DATASET_KEY), "full"
    )
    return joined_df.select(
        *DATASET_KEY,
        col("in_template").isNotNull().alias("in_template"),
        col("in_current").isNotNull().alias("in_current"),
        coalesce("template_caption", "current_caption").alias("caption"),
    )


def filter_unmatched_keys(keys: DataFrame) -> DataFrame:
    """Keep unmatched `presence` rows; `side` is `missing` from or `extra` in the current catalog."""
    side = when(col("in_template"), "missing").otherwise("extra")
    return keys.filter(col("in_template") != col("in_current")).withColumn("side", side)


def _project_presence() -> Column:
    """Aggregate a project's `presence` rows into a label for which catalogs contain it."""
    return (
        when(~bool_or("in_current"), "template_only")
        .when(~bool_or("in_template"), "current_only")
        .otherwise("both")
        .alias("presence")
    )


def _all_keys_match() -> Column:
    return bool_and(col("in_template") & col("in_current"))


def workspace_matches(template_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return `all_match` per workspace: whether both catalogs have exactly the same keys."""
    presence_df = presence(template_df, current_df)
    return presence_df.groupBy("workspace_id").agg(_all_keys_match().alias("all_match"))


def match_summary(template_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Summarize the missing keys, extra keys and match status per workspace and project."""

    def collect_absent_keys(flag_col: str) -> Column:
        absent_keys = collect_list(when(~col(flag_col), col("dataset_key")))
        return array_join(sort_array(absent_keys), ",")

    presence_df = presence(template_df, current_df)
    projects_df = presence_df.groupBy(*PROJECT_KEY).agg(
        _project_presence(),
        collect_absent_keys("in_current").alias("missing_keys"),
        collect_absent_keys("in_template").alias("extra_keys"),
        _all_keys_match().alias("project_match"),
    )
    return join_summary(
        projects_df, workspace_matches(template_df, current_df), ["workspace_id"]
    )


def build_reconciliation_actions(
    template_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Return the add and remove actions that make `current_df` match `template_df`.

    A project that exists in only one catalog gets a single project-level action.
    """
    presence_df = presence(template_df, current_df)
    projects_df = presence_df.groupBy(*PROJECT_KEY).agg(_project_presence())
    is_shared_project = col("presence") == "both"
    operation = when(col("in_template"), "add").otherwise("remove")
    return (
        join_summary(filter_unmatched_keys(presence_df), projects_df, PROJECT_KEY)
        .select(
            *PROJECT_KEY,
            when(is_shared_project, col("dataset_key")).alias("dataset_key"),
            concat(
                operation, when(is_shared_project, "_dataset").otherwise("_project")
            ).alias("action"),
        )
        .distinct()
    )


def upsert(
    stored_df: DataFrame, candidates_df: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Upsert candidate entries into a stored template catalog and report the `action` per key.

    Each candidate is compared with the stored entry, not with other candidates. If several are
    accepted for a key, the last one by `order` is used.
    """
    existing_df = stored_df.select(
        *DATASET_KEY, struct(*TEMPLATE_FIELDS).alias("stored")
    )
    joined_df = join_summary(candidates_df, existing_df, DATASET_KEY, "left")
    accepted_df = joined_df.filter(_supersedes(col("stored")))
    latest_df = latest(
        accepted_df.select(*DATASET_KEY, *order, *TEMPLATE_FIELDS), DATASET_KEY, order
    )
    updates_df = latest_df.select(
        *DATASET_KEY, struct(*TEMPLATE_FIELDS).alias("winner")
    )
    action = (
        when(col("winner").isNull(), "kept")
        .when(col("stored").isNull(), "inserted")
        .otherwise("replaced")
    )
    return (
        existing_df.join(updates_df, list(DATASET_KEY), "full")
        .select(
            *DATASET_KEY,
            coalesce("winner", "stored").alias("entry"),
            action.alias("action"),
        )
        .select(*DATASET_KEY, "entry.*", "action")
    )


def _supersedes(stored_entry: Column) -> Column:
    """Check whether a candidate may replace `stored_entry`. True if months cannot be compared."""
    candidate_month = extract_caption_year_month(col("caption"))
    stored_month = extract_caption_year_month(stored_entry["caption"])
    is_later_copy = has_suffix(col("caption"), col("dataset_key"))
    is_incomplete = empty_to_null(stored_entry["object_id"]).isNull()
    return (
        when(candidate_month < stored_month, False)
        .when(candidate_month == stored_month, is_later_copy | is_incomplete)
        .otherwise(True)
    )


def build_catalog_from_files(
    files_df: DataFrame, period: str, salt: str, *tie_breakers: str
) -> DataFrame:
    """Build the current catalog from each published CSV file's workspace, project, name and path.

    Files that share a dataset key are deduplicated to the name that sorts last, which has the
    latest year-month prefix.
    """
    file_name = col("file_name")
    order = ["file_name", *tie_breakers]
    dataset_key = strip_year_month_prefix(file_caption(file_name)).alias("dataset_key")
    generated_ids = surrogate_ids(file_name, *map(col, PROJECT_KEY), salt=salt)
    return latest(
        files_df.select(*PROJECT_KEY, dataset_key, *order, "file_path"),
        DATASET_KEY,
        order,
    ).select(
        *DATASET_KEY,
        lit(period).alias("period"),
        file_caption(file_name).alias("caption"),
        *(identifier.alias(column) for column, identifier in generated_ids.items()),
        lit("csv").alias("file_type"),
        "file_path",
    )
