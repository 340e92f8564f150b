"""Schemas and readers for the input tables.

Every job takes its `inputs` either as a folder that holds each table as `<name>.parquet`, or as
a mapping from table name to DataFrame, for tables stored in a catalog or another format.
"""

import hashlib
from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rivalgauge.sources.folders import Folder, Location

Inputs = Location | Mapping[str, DataFrame]

TABLE_EXTENSION = ".parquet"

_CATALOG_ENTRY_SCHEMA = """
    workspace_id bigint, project string, dataset_key string,
    caption string, federated_name string, textscan_name string, object_id string"""

SCHEMAS = {
    "app_downloads": """
        country string, company string, company_type string, month string, downloads bigint,
        store string, app_id string""",
    "app_ratings": """
        date date, store string, app_id string, country_code string, brand string,
        one bigint, two bigint, three bigint, four bigint, five bigint, table_suffix string""",
    "traffic_data": """
        month date, company_type string, company string, domain string, country string,
        visits bigint, bounce_rate double, pages_per_visit decimal(6,2), model_version int,
        is_estimate boolean, loaded_at timestamp_ltz, note string""",
    "company_domains": "company string, domains array<string>",
    "api_responses": """
        response_id bigint, domain string, endpoint string, start_month string, end_month string,
        fetched_at timestamp_ltz, http_status int, body string, error string""",
    "export_manifest": """
        folder string, name string,
        queries array<struct<name: string, query: string, template: string, legacy: boolean,
                             filename_pattern: string, note: string>>""",
    "date_rules": "column_name string, project string, pattern string",
    "csv_files": """
        file_id bigint, workspace_id bigint, project string, file_name string, content string""",
    "workbooks": """
        doc_id bigint, workspace_id bigint, label string, file_name string,
        saved_at timestamp_ltz, copied_from bigint, xml string""",
    "template_catalog": f"{_CATALOG_ENTRY_SCHEMA}, twb_file string",
    "current_catalog": f"{_CATALOG_ENTRY_SCHEMA}, file_type string, file_path string",
    "catalog_files": "copy_id bigint, workspace_id bigint, saved_at timestamp_ltz, body string",
    "workbook_archives": """
        archive_id bigint, workspace_id bigint, file_name string, saved_at timestamp_ltz,
        content binary""",
    "loose_files": """
        file_id bigint, workspace_id bigint, path string, saved_at timestamp_ltz, content binary""",
}


def get_table_path(folder: Folder, name: str) -> Folder:
    """Return the path of table `name` in an input folder."""
    return folder / f"{name}{TABLE_EXTENSION}"


def list_table_names(spark: SparkSession, inputs: Inputs) -> list[str]:
    """List the names of all input tables, including those without a declared schema."""
    if isinstance(inputs, Mapping):
        return list(inputs)
    names = Folder(spark, inputs).names()
    return [
        name.removesuffix(TABLE_EXTENSION)
        for name in names
        if name.endswith(TABLE_EXTENSION)
    ]


def read_table(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read an input table, selecting only the columns in its declared schema."""
    schema = StructType.fromDDL(SCHEMAS[name])
    if isinstance(inputs, Mapping):
        return inputs[name].select(schema.names)
    return (
        get_table_path(Folder(spark, inputs), name)
        .read_table(schema)
        .select(schema.names)
    )


def override_tables(spark: SparkSession, inputs: Inputs, **tables: DataFrame) -> Inputs:
    """Return `inputs` with the given tables overridden. The other tables are read lazily."""
    return ChainMap(
        tables, inputs if isinstance(inputs, Mapping) else _FolderTables(spark, inputs)
    )


class _FolderTables(Mapping):
    def __init__(self, spark: SparkSession, folder: Location) -> None:
        self._spark = spark
        self._folder = folder
        self._names = list_table_names(spark, folder)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return read_table_all_columns(self._spark, self._folder, name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def get_inputs_id(spark: SparkSession, inputs: Inputs) -> str:
    """Return a stable ID for the inputs: their folder URI, or a hash of their file paths."""
    if not isinstance(inputs, Mapping):
        return Folder(spark, inputs).uri
    files = [(name, sorted(inputs[name].inputFiles())) for name in sorted(inputs)]
    return hashlib.sha256(repr(files).encode()).hexdigest()


def read_catalogs(spark: SparkSession, inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Read the template catalog and the current catalog."""
    template = read_table(spark, inputs, "template_catalog")
    return template, read_table(spark, inputs, "current_catalog")


def read_table_all_columns(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read an input table with all its columns, declared or not, for pass-through exports."""
    if isinstance(inputs, Mapping):
        return inputs[name]
    return get_table_path(Folder(spark, inputs), name).read_table()


def read_table_or_empty(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it is missing, as on the first run."""
    if isinstance(inputs, Mapping):
        table_exists = name in inputs
    else:
        table_exists = (
            get_table_path(Folder(spark, inputs), name).last_complete().exists()
        )
    return (
        read_table(spark, inputs, name)
        if table_exists
        else local_table(spark, [], SCHEMAS[name])
    )


def read_stream(
    spark: SparkSession, inputs: Inputs, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream. A mapping must supply a streaming DataFrame."""
    if isinstance(inputs, Mapping):
        return read_table(spark, inputs, name)
    schema = StructType.fromDDL(SCHEMAS[name])
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder = Folder(spark, inputs)
    table = get_table_path(folder, name)
    # The file source requires a directory or a glob, so use a glob for a single-file table.
    path = (
        f"{folder.pattern}/{{{name}{TABLE_EXTENSION}}}"
        if table.is_file()
        else table.pattern
    )
    return reader.parquet(path).select(schema.names)


def local_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as run metadata."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )
