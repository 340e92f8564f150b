"""Workspace catalog snapshots, stored as JSON of the form `{project: {dataset_key: entry}}`."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    forall,
    inline,
    inline_outer,
    lit,
    map_entries,
    posexplode,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from rivalgauge.functions.arrays import deduplicate_by_key, let, evaluate_once
from rivalgauge.functions.json_text import (
    is_text_or_null,
    json_string,
    parse_strict_json,
)
from rivalgauge.operators.catalogs import (
    DATASET_KEY,
    IDENTIFIERS,
    PROJECT_KEY,
    TEMPLATE_FIELDS,
)
from rivalgauge.operators.groups import with_rank

COPY_ORDER = ("saved_at", "copy_id")

# Parse fields as variants, because a string field would also accept numbers and objects.
_ENTRY_TYPE = "struct<{}>".format(
    ", ".join(f"{name}: variant" for name in TEMPLATE_FIELDS)
)


def parse_projects(body: Column) -> Column:
    """Parse a snapshot into projects with their `datasets`, or return null if it is malformed.

    A valid snapshot has objects at all three levels, and every field is a string, null or absent.
    If an object has duplicate keys, the last value is used.
    """

    def get_members(json_object: Column) -> Column:
        return deduplicate_by_key(map_entries(json_object), "key")

    def parse_dataset(member: Column) -> Column:
        entry = member["value"]
        checks = [
            entry.isNotNull(),
            *(is_text_or_null(entry[name]) for name in TEMPLATE_FIELDS),
        ]
        fields = [
            entry[name].try_cast("string").alias(name) for name in TEMPLATE_FIELDS
        ]
        dataset = struct(member["key"].alias("dataset_key"), *fields)
        return when(reduce(operator.and_, checks), dataset)

    def parse_project(member: Column) -> Column:
        def build_project(datasets: Column) -> Column:
            project = struct(member["key"].alias("project"), datasets.alias("datasets"))
            return when(datasets.isNotNull(), project)

        return let(
            _null_if_any_null(transform(get_members(member["value"]), parse_dataset)),
            build_project,
        )

    parsed = parse_strict_json(body, f"map<string, map<string, {_ENTRY_TYPE}>>")
    return _null_if_any_null(transform(get_members(parsed), parse_project))


def _null_if_any_null(items: Column) -> Column:
    return let(
        items, lambda array: when(forall(array, lambda item: item.isNotNull()), array)
    )


def parse_copies(catalog_files: DataFrame) -> DataFrame:
    """Add parsed `projects` and a `readable` flag, keeping `body` only for malformed snapshots."""
    is_readable = col("projects").isNotNull()
    return catalog_files.withColumn(
        "projects", evaluate_once(parse_projects(col("body")))
    ).withColumns({"readable": is_readable, "body": when(~is_readable, col("body"))})


def unreadable_copies(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots that failed parsing, with their raw `body`."""
    return snapshots.filter(~col("readable")).select(
        "copy_id", "workspace_id", "saved_at", "body"
    )


def explode_copies(
    snapshots: DataFrame, *keep_columns: str, empty_projects: bool = False
) -> DataFrame:
    """Explode parsed snapshots into one row per snapshot, project and dataset.

    If `empty_projects` is set, also emit one row for each project with no datasets.
    """
    datasets = inline_outer("datasets") if empty_projects else inline("datasets")
    projects = snapshots.select(*keep_columns, "workspace_id", inline("projects"))
    return projects.select(*keep_columns, "workspace_id", "project", datasets)


def serialize_catalog(catalog: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Serialize each workspace to an indented JSON `body` with `projects` and `datasets` counts."""

    def format_member(key: Column | str, value: Column, depth: int) -> Column:
        return concat(lit("  " * depth), json_string(key), lit(": "), value)

    def format_object(members: Column, depth: int) -> Column:
        return concat(
            lit("{\n"), array_join(members, ",\n"), lit(f"\n{'  ' * depth}}}")
        )

    entry = format_object(
        F.array(*(format_member(lit(name), json_string(name), 3) for name in fields)), 2
    )
    sorted_members = sort_array(collect_list("text"))
    return (
        catalog.select(
            *PROJECT_KEY, format_member("dataset_key", entry, 2).alias("text")
        )
        .groupBy(*PROJECT_KEY)
        .agg(
            format_member("project", format_object(sorted_members, 1), 1).alias("text"),
            count("*").alias("rows"),
        )
        .groupBy("workspace_id")
        .agg(
            count("*").alias("projects"),
            F.sum("rows").alias("datasets"),
            format_object(sorted_members, 0).alias("body"),
        )
    )


def versions(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each dataset.

    Returns one row per run of a workspace's consecutive valid snapshots in which the dataset is
    unchanged. Every entry emits an open event (+1) at its own snapshot and a close event (-1) at
    the next. If the next snapshot has the same entry, the events there cancel out, so a plain
    aggregation leaves only the boundaries of each run.
    """
    valid = snapshots.filter("readable").select("workspace_id", *COPY_ORDER, "projects")
    numbered = with_rank(valid, ["workspace_id"], COPY_ORDER, "copy_no")
    entry_columns = [*DATASET_KEY, *IDENTIFIERS]
    is_open_event = col("step") > 0
    boundaries = (
        explode_copies(numbered, "copy_no")
        .select(
            *entry_columns, "copy_no", posexplode(lit([1, -1])).alias("later", "step")
        )
        .groupBy(*entry_columns, (col("copy_no") + col("later")).alias("copy_no"))
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
    )
    # In time order, a dataset's boundaries alternate between open and close events.
    ranked_boundaries = with_rank(
        boundaries, DATASET_KEY, ["copy_no", "step"], "end_no"
    )
    snapshot_times = numbered.select("workspace_id", "copy_no", "saved_at")
    return (
        ranked_boundaries.join(snapshot_times, ["workspace_id", "copy_no"], "left")
        .groupBy(
            *DATASET_KEY,
            shiftright(col("end_no") + 1, 1).alias("version"),
            *IDENTIFIERS,
        )
        .agg(
            F.max(when(is_open_event, col("saved_at"))).alias("valid_from"),
            F.max(when(~is_open_event, col("saved_at"))).alias("valid_to"),
        )
    )
