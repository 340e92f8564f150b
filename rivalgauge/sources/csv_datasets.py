"""Round-trip I/O for CSV datasets: folders of UTF-8 part files, each with a header."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnan,
    lit,
    regexp_replace,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rivalgauge.functions.columns import (
    convert_columns_by_type,
    deduplicate_column_names,
)
from rivalgauge.functions.csv_text import INFINITY, NAN, NEGATIVE_INFINITY
from rivalgauge.sources.folders import Folder

# Multiline CSV files are not splittable across tasks, so keep part files small.
ROWS_PER_PART = 1_000_000

_FIRST_RECORD = r'\A(?:[^"\n]++|"[^"]*+")*+\n'
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def write_csv(df: DataFrame, target: Folder) -> int:
    """Create or overwrite the dataset at `target` and return the number of data rows written.

    Nulls and empty strings are both written as empty fields.
    """
    observation = Observation()
    observed_df = _format_csv_columns(df).observe(observation, count("*").alias("rows"))
    # Quote empty fields in single-column output, or they become blank lines that readers skip.
    empty_value = '""' if len(df.columns) == 1 else ""
    writer = observed_df.write.options(
        **_DIALECT,
        **_FORMAT_OPTIONS,
        emptyValue=empty_value,
        maxRecordsPerFile=ROWS_PER_PART,
    )
    with target.replacing() as path:
        writer.csv(path)
    return observation.get["rows"]


def read_csv(source: Folder, schema: StructType | str) -> DataFrame:
    """Read a dataset with the given schema, failing fast on malformed values."""
    return source.spark.read.options(**_DIALECT).csv(
        source.last_complete().pattern,
        schema=schema,
        multiLine=True,
        charToEscapeQuoteEscaping='"',
        nanValue=NAN,
        positiveInf=INFINITY,
        negativeInf=NEGATIVE_INFINITY,
        mode="FAILFAST",
    )


def read_records(source: Folder, header: Sequence[str]) -> DataFrame:
    """Read a dataset as `header` and `fields` string arrays, nulling repeated header names."""
    column_names = [
        name if header.index(name) == index else None
        for index, name in enumerate(header)
    ]
    schema = StructType(
        [StructField(name, StringType()) for name in deduplicate_column_names(header)]
    )
    records_df = read_csv(source, schema)
    return records_df.select(
        lit(column_names).alias("header"), array("*").alias("fields")
    )


def read_csv_chunks(source: Folder) -> DataFrame:
    """Read part files as `content` chunks that form one CSV when concatenated in `piece` order."""
    source = source.last_complete()
    content = col("content")
    part_name = col("piece")
    headerless_content = regexp_replace(content.cast("string"), _FIRST_RECORD, "").cast(
        "binary"
    )
    parts_df = source.spark.read.format("binaryFile").load(source.pattern)
    return parts_df.withColumn("piece", substring_index("path", "/", -1)).select(
        part_name,
        when(part_name == source.names()[0], content)
        .otherwise(headerless_content)
        .alias("content"),
    )


def _format_csv_columns(df: DataFrame) -> DataFrame:
    """Serialize values that the CSV writer does not support or would write as a blank line."""
    formatted_df = convert_columns_by_type(df, _format_csv_field)
    if len(df.columns) > 1:
        return formatted_df
    return convert_columns_by_type(
        formatted_df, lambda value, _: coalesce(value.cast("string"), lit(""))
    )


def _format_csv_field(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DoubleType | FloatType):
        return (
            when(isnan(value), NAN)
            .when(value == math.inf, INFINITY)
            .when(value == -math.inf, NEGATIVE_INFINITY)
            .otherwise(value.cast("string"))
        )
    if isinstance(data_type, ArrayType | MapType | StructType | VariantType):
        return to_json(value)
    if isinstance(data_type, DateType | NullType):
        return value.cast("string")
    return value
