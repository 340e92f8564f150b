"""A table kept as a family of dated shards, one folder per suffix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rivalgauge.periods import MonthRange
from rivalgauge.sources.folders import Folder

SUFFIX_COLUMN = "table_suffix"


def write_shards(rows: DataFrame, family: Folder) -> None:
    """Write each row to the shard that its suffix names, replacing only those shards.

    Rebalancing gathers a small shard in one file and spreads a large one over many tasks.
    """
    (
        rows.hint("rebalance", SUFFIX_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(family.path, partitionBy=SUFFIX_COLUMN)
    )


def read_shards(
    family: Folder, schema: StructType | str, months: MonthRange
) -> DataFrame:
    """Read only the shards in range. The schema keeps a suffix of digits from becoming a number."""
    return filter_shard_range(family.read_table(schema), months)


def filter_shard_range(rows: DataFrame, months: MonthRange) -> DataFrame:
    """The rows whose suffix lies, as text, between the first days of the first and last month."""
    return rows.filter(col(SUFFIX_COLUMN).between(*months.formatted("%Y%m%d")))
