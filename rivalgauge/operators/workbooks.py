"""Parse workbook XML and resolve its data sources and their references.

Each workbook is one row, so its elements are matched within that row, without a shuffle.
The `outline` column is produced by `parse_workbooks`; it is null when the workbook's XML is
null or malformed.
"""

import sys
from collections.abc import Mapping
from xml.etree.ElementTree import Element

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    length,
    lit,
    replace,
    size,
    struct,
    substr,
    transform,
    when,
)

from rivalgauge.functions.arrays import first_where, let, evaluate_once
from rivalgauge.functions.literals import first_equal, first_overlapping
from rivalgauge.functions.names import (
    CSV_EXTENSION,
    empty_to_null,
    extract_label_project,
    get_export_year_month,
    remove_csv_extension,
)
from rivalgauge.functions.xml_text import (
    NODE,
    TEXT,
    ElementSelector,
    Field,
    DocumentOrderSelector,
    LookupSelector,
    select_xml,
)
from rivalgauge.operators.filters import having
from rivalgauge.session import limit_python_batches

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEXT_CONNECTION = "textscan"


def _caption(element: Element) -> str:
    return element.get("caption", "")


def _text_connection_caption(connection: Element) -> str | None:
    return (
        connection.get("caption")
        if TEXT_CONNECTION in connection.get("name", "")
        else None
    )


def _plain_caption(source: Element) -> str:
    return _caption(source).replace(CSV_EXTENSION, "")


def _parent_name(record: Element) -> str | None:
    name = record.findtext("parent-name")
    return (
        name.replace(CSV_EXTENSION, "")
        if name and record.findtext("object-id")
        else None
    )


def _bare_parent_name(record: Element) -> str | None:
    name = _parent_name(record)
    return name and name.strip("[]")


_SOURCE = {"name": "@name", "caption": "@caption"}
_CONNECTIONS = ElementSelector("//named-connection", name="@name")
_RECORDS = ElementSelector(
    "//metadata-record", node=NODE, parent="parent-name", id="object-id"
)

SOURCES = {"sources": ElementSelector("//datasource", **_SOURCE)}
SOURCE_COLUMNS = {
    "sources": ElementSelector(
        "//datasource",
        **_SOURCE,
        columns=ElementSelector("//metadata-record/remote-name", name=TEXT),
    )
}
# Select each source's own elements plus its only three workbook-wide fallback candidates.
SOURCE_DETAILS = {
    "sources": ElementSelector(
        "//datasource",
        **_SOURCE,
        connections=_CONNECTIONS,
        records=_RECORDS,
        namesake=LookupSelector(
            _CONNECTIONS, _text_connection_caption, _caption, first_equal
        ),
        first_exact=LookupSelector(
            _RECORDS, _bare_parent_name, _plain_caption, first_equal
        ),
        first_fitting=LookupSelector(
            _RECORDS, _parent_name, _plain_caption, first_overlapping
        ),
    )
}
ALL_ELEMENTS = {
    "elements": DocumentOrderSelector(
        "source",
        source=ElementSelector("//datasource", name="@name", value="@caption"),
        connection=ElementSelector(
            "//named-connection", name="@name", value="@caption"
        ),
        record=ElementSelector(
            "//metadata-record", name="parent-name", value="object-id"
        ),
        member=ElementSelector(
            "//groupfilter[@function='member']", name="@level", value="@member"
        ),
        axis=ElementSelector(
            "//style-rule[@element='axis']/encoding",
            name="@major-units",
            value="@major-origin",
        ),
    )
}
WORKSHEETS = {
    "worksheets": ElementSelector(
        "worksheets/worksheet",
        name="@name",
        sources=ElementSelector("//datasource", name="@name"),
    )
}


def parse_workbooks(
    workbooks: DataFrame,
    selectors: Mapping[str, Field],
    condition: Column | None = None,
) -> DataFrame:
    """Parse each workbook once and add the elements matched by `selectors` as `outline`.

    If `condition` is given, only the rows that satisfy it are parsed.
    """
    limit_python_batches(workbooks.sparkSession)
    xml = col("xml") if condition is None else when(condition, col("xml"))
    return workbooks.withColumn("outline", evaluate_once(select_xml(xml, **selectors)))


def captioned_sources(outline: Column) -> Column:
    """Return captioned sources, with their 1-based position among all sources as `source_no`."""
    numbered = transform(
        outline["sources"], lambda src, i: src.withField("source_no", i + 1)
    )
    return F.filter(numbered, lambda src: src["caption"] != "")


def resolve_source_identifiers(outline: Column) -> Column:
    """Resolve the four identifiers of each captioned source; missing ones become empty strings.

    Expects an outline parsed with `SOURCE_DETAILS`.
    """

    def resolve_source(source: Column) -> Column:
        identifiers = {
            "federated_name": source["name"],
            "textscan_name": _connection_name(source),
            "object_id": _object_id(source),
        }
        return struct(
            source["source_no"].alias("source_no"),
            source["caption"].alias("caption"),
            *(
                coalesce(value, lit("")).alias(name)
                for name, value in identifiers.items()
            ),
        )

    return transform(captioned_sources(outline), resolve_source)


def _connection_name(source: Column) -> Column:
    """Return the name of the source's first text connection.

    Falls back to the workbook's first text connection with the same caption.
    """
    local = first_where(
        source["connections"], lambda conn: conn["name"].contains(TEXT_CONNECTION)
    )
    return coalesce(local, source["namesake"])["name"]


def _object_id(source: Column) -> Column:
    """Return the object ID of the workbook's metadata record that best matches the source caption.

    A record matches if its parent name contains the caption or vice versa. Exact matches rank
    first, so that `downloads` does not get the ID of `downloads_ranking`. Ties are broken by
    preferring records inside the source, then by document order.
    """

    def find_best_match(caption: Column) -> Column:
        def build_sort_key(record: Column, index: Column) -> Column:
            parent = remove_csv_extension(record["parent"])
            is_valid = (record["parent"] != "") & (record["id"] != "")
            unquoted_name = replace(replace(parent, lit("[")), lit("]"))
            key = struct(
                (unquoted_name != caption).alias("inexact"),
                (index >= size(source["records"])).alias("elsewhere"),
                record["node"].alias("node"),
                record["id"].alias("id"),
            )
            return when(
                is_valid & (parent.contains(caption) | caption.contains(parent)), key
            )

        fallbacks = array(source["first_exact"], source["first_fitting"])
        return array_min(
            transform(concat(source["records"], fallbacks), build_sort_key)
        )["id"]

    return let(remove_csv_extension(source["caption"]), find_best_match)


def with_project_and_stamp(workbooks: DataFrame) -> DataFrame:
    """Add the `project` and year-month `stamp` parsed from `label`, each null if absent."""
    label = col("label")
    return workbooks.withColumns(
        {"project": extract_label_project(label), "stamp": get_export_year_month(label)}
    )


def match_sources_to_datasets(sources: DataFrame, keys: DataFrame) -> DataFrame:
    """Join sources captioned `<stamp>_<key>` or `<stamp>_<key>.csv` to their `dataset_key`.

    `keys` lists each project's dataset keys. Stripping the prefix makes this an equi-join.
    """
    key = col("dataset_key")
    prefix = concat("stamp", lit("_"))
    key_variants = keys.withColumn(
        "_name", explode(array(key, concat(key, lit(CSV_EXTENSION))))
    )
    return (
        having(sources, "project", "stamp")
        .filter(col("caption").startswith(prefix))
        .withColumn("_name", substr("caption", length(prefix) + 1))
        .join(key_variants, ["project", "_name"])
        .drop("_name")
    )


def worksheet_sources(outline: Column) -> Column:
    """Return one `(federated_name, worksheet)` struct per worksheet and distinct source it uses.

    Expects an outline parsed with `WORKSHEETS`.
    """

    def get_source_references(worksheet: Column) -> Column:
        title = empty_to_null(worksheet["name"]).alias("worksheet")
        names = array_distinct(array_compact(worksheet["sources"]["name"]))
        return transform(
            names, lambda name: struct(name.alias("federated_name"), title)
        )

    return flatten(transform(outline["worksheets"], get_source_references))
