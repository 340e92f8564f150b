"""Helpers that operate on all columns of a DataFrame."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType


def convert_columns_by_type(
    df: DataFrame, convert: Callable[[Column, DataType], Column]
) -> DataFrame:
    """Convert each column by its data type. Duplicate names and special characters are safe."""
    positional_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    converted_cols = [
        convert(col(field.name), field.dataType) for field in positional_df.schema
    ]
    return positional_df.select(converted_cols).toDF(*df.columns)


def deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Append `_` to column names until each is non-empty and unique, ignoring case."""
    seen, unique_names = {""}, []
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names
