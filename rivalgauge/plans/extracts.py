"""Convert CSV datasets and warehouse tables to typed extracts for dashboards."""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2

from rivalgauge.operators.extracts import (
    DATASET,
    columns_by_stored_name,
    cells,
    profile_columns,
    infer_column_types,
    filter_csv_files,
    validate_date_columns,
    parse_file_records,
    cast_and_profile_records,
    cast_records,
    cast_to_extract_types,
    without_nan,
)
from rivalgauge.operators.filters import having
from rivalgauge.operators.inventory import csv_listing
from rivalgauge.plans.files import DATE_RULES_FILE
from rivalgauge.plans.layout import columns_table, error_table, extract_table
from rivalgauge.session import run_concurrently, default_settings
from rivalgauge.sources.csv_datasets import read_records
from rivalgauge.sources.csv_ranges import RANGE_BYTES, read_in_chunks
from rivalgauge.sources.files import list_tree
from rivalgauge.sources.folders import (
    Folder,
    Location,
    resolve_output_folder,
    scratch_folder,
)
from rivalgauge.sources.manifest import read_date_rules_file
from rivalgauge.sources.tables import (
    SCHEMAS,
    Inputs,
    local_table,
    read_table,
    read_table_all_columns,
)

# A dataset key: (project, dataset name).
Dataset = tuple[str, str]

_RECORDS = "project string, dataset string, header array<string>, fields array<string>"
_PROFILES = """
    project string, dataset string, column_name string, column_no int, row_count bigint,
    values bigint, nans bigint, bad_dates bigint, inferred_type string"""

# Sample size for inferring an exported dataset's schema, which is then checked against all records.
_OPENING_RECORDS = 1000

# The JVM does not JIT-compile larger methods, so Spark must split a wide dataset's type checks.
_SHORT_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def _load_csv_files(
    inputs: Inputs, output: Folder, from_tree: bool, range_bytes: int
) -> DataFrame:
    """Load CSV files from the table, or chunks from a directory, with `earlier_records` offsets."""
    if not from_tree:
        files = read_table(output.spark, inputs, "csv_files")
        return filter_csv_files(files).withColumn("earlier_records", lit(0))
    root = Folder(output.spark, inputs)
    chunks, unreadable_files = read_in_chunks(
        csv_listing(list_tree(root)), root, range_bytes
    )
    error_table(output, "unread_csv_files").write_table(unreadable_files)
    return filter_csv_files(chunks)


def _load_date_rules(spark: SparkSession, inputs: Inputs, from_tree: bool) -> DataFrame:
    if not from_tree:
        return read_table(spark, inputs, "date_rules")
    if (rules_file := Folder(spark, inputs) / DATE_RULES_FILE).exists():
        return read_date_rules_file(rules_file)
    return local_table(spark, [], SCHEMAS["date_rules"])


def csv_scan(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    from_tree: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return one row per cell of every CSV file, regardless of header, without trimming or casting.

    With `from_tree`, `inputs` is a directory tree, as in `import_files`. Files can then be any
    size because they are split across tasks in chunks of `range_bytes`, and `record_no` is a
    bigint. Files that cannot be read as UTF-8 are listed in an error table.
    """
    files = _load_csv_files(
        inputs, resolve_output_folder(spark, output_dir), from_tree, range_bytes
    )
    records = parse_file_records(
        files, "file_id", "earlier_records", repeated_names=True
    )
    record_no = (col("earlier_records") + col("record_no")).alias("record_no")
    return cells(having(records, "record_no")).select(
        "file_id", record_no, "column_no", "column_name", "value"
    )


def coerce_dates(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    from_tree: bool = False,
) -> DataFrame:
    """Report whether each column matched by a date rule fully converts to dates, and if not, why.

    With `from_tree`, files are read as in `csv_scan`, using the tree's `date_rules.json`.
    """
    files = _load_csv_files(
        inputs, resolve_output_folder(spark, output_dir), from_tree, RANGE_BYTES
    )
    return validate_date_columns(files, _load_date_rules(spark, inputs, from_tree))


def typed_extract_export(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    table: str = "traffic_data",
) -> DataFrame:
    """Cast a table to extract types, write it to `extracts/warehouse/<table>`, and read it back."""
    extract = without_nan(
        cast_to_extract_types(read_table_all_columns(spark, inputs, table))
    )
    return extract_table(
        resolve_output_folder(spark, output_dir), "warehouse", table
    ).write_table(extract)


def csv_to_typed_extracts(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: Location | None = None,
    from_tree: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Write each CSV dataset to `extracts/<project>/<dataset>` and return the column metadata.

    A dataset consists of the files that share a name across workspaces. Types are inferred, and
    date rules are applied to columns that contain only dates. The `extract_columns` table records
    the results and each column's `stored_name`, which disambiguates headers differing only in case.

    With `from_tree`, files are read as in `csv_scan`, using the tree's `date_rules.json`.
    """
    output = resolve_output_folder(spark, output_dir)
    files = _load_csv_files(inputs, output, from_tree, range_bytes)
    columns = convert_files(files, _load_date_rules(spark, inputs, from_tree), output)
    return columns.drop("column_no", "message", "stored_name")


def _partition_id(dataset: Dataset) -> str:
    """Hash the dataset key, which may contain characters that are invalid in a partition path."""
    return "".join(hashlib.sha256(name.encode()).hexdigest() for name in dataset)


def convert_files(files: DataFrame, date_rules: DataFrame, folder: Folder) -> DataFrame:
    """Write extracts for a DataFrame of CSV files and return the column metadata."""
    partition_id = concat(*(sha2(name, 256) for name in DATASET))
    records = parse_file_records(
        filter_csv_files(files).withColumn("part", partition_id), *DATASET, "part"
    )
    with scratch_folder(folder.spark) as scratch:
        # Parse once and partition by dataset so that each write reads only its own records.
        staged = (scratch / "records").write_table(records.drop("record_no"), "part")

        def get_records(datasets: Sequence[Dataset]) -> DataFrame:
            return staged.filter(col("part").isin(*map(_partition_id, datasets)))

        columns = infer_column_types(profile_columns(staged, date_rules), date_rules)
        schemas = _collect_schemas(columns)
        _write_extracts(get_records, schemas, folder)
        return _write_column_metadata(columns, schemas, folder)


def convert_datasets(
    datasets: Mapping[Dataset, tuple[Folder, list[str]]],
    date_rules: DataFrame,
    folder: Folder,
) -> DataFrame:
    """Write extracts for exported datasets, given their headers, and return the column metadata.

    Each dataset is written and profiled in one pass, using a schema inferred from its first
    records. It is reread only if the full profile yields a different schema, in which case the
    staged output is discarded.
    """
    records = {
        dataset: read_records(*source).withColumns(
            dict(zip(DATASET, map(lit, dataset)))
        )
        for dataset, source in datasets.items()
    }
    # Add a header-only row per dataset so that empty datasets are not skipped.
    headers = [
        {"project": project, "dataset": name, "header": header}
        for (project, name), (_, header) in datasets.items()
    ]
    headers_df = local_table(folder.spark, headers, _RECORDS)

    def get_records(dataset_keys: Sequence[Dataset]) -> DataFrame:
        dfs = (
            records[dataset].withColumn("part", lit(_partition_id(dataset)))
            for dataset in dataset_keys
        )
        return reduce(DataFrame.union, dfs)

    samples = (df.limit(_OPENING_RECORDS) for df in records.values())
    sample_df = reduce(DataFrame.unionByName, samples, headers_df)
    sample_schemas = _collect_schemas(
        infer_column_types(profile_columns(sample_df, date_rules), date_rules)
    )

    def stage_and_profile(staging: Folder, dataset: Dataset) -> list[dict]:
        observation = Observation()
        typed_records = cast_and_profile_records(
            records[dataset], sample_schemas[dataset], observation
        )
        (staging / _partition_id(dataset)).write_table(typed_records)
        metrics = observation.get
        return [
            profile.asDict() | {"row_count": metrics["row_count"]}
            for profile in metrics["profiles"]
        ]

    spark, corrected_schemas = folder.spark, {}
    with folder.staging() as staging:
        with default_settings(spark, _SHORT_METHODS):
            profiles = list(
                chain(
                    *run_concurrently(
                        spark, partial(stage_and_profile, staging), sample_schemas
                    )
                )
            )
        columns = infer_column_types(
            local_table(spark, profiles, _PROFILES), date_rules
        )
        schemas = _collect_schemas(columns)
        for dataset, schema in schemas.items():
            if _schema_signature(schema) == _schema_signature(sample_schemas[dataset]):
                extract_table(folder, *dataset).take_over(
                    staging / _partition_id(dataset)
                )
            else:
                corrected_schemas[dataset] = schema
    _write_extracts(get_records, corrected_schemas, folder)
    return _write_column_metadata(columns, schemas, folder)


def _collect_schemas(columns: DataFrame) -> dict[Dataset, list[Row]]:
    """Collect each dataset's schema. Only column metadata is brought to the driver."""
    schemas = defaultdict(list)
    for column in columns.collect():
        schemas[column.project, column.dataset].append(column)
    return schemas


def _schema_signature(schema: Sequence[Row]) -> tuple[tuple[str, str], ...]:
    return tuple(
        (column.column_name, column.column_type)
        for column in columns_by_stored_name(schema).values()
    )


def _write_extracts(
    get_records: Callable[[Sequence[Dataset]], DataFrame],
    schemas: Mapping[Dataset, list[Row]],
    folder: Folder,
) -> None:
    """Write the extracts, batching datasets that share a schema into a single write."""
    datasets_by_schema = defaultdict(list)
    for dataset, dataset_schema in schemas.items():
        datasets_by_schema[_schema_signature(dataset_schema)].append(dataset)

    def write_batch(datasets: list[Dataset]) -> None:
        records = get_records(datasets)
        schema = schemas[datasets[0]]
        if len(datasets) == 1:
            extract_table(folder, *datasets[0]).write_table(
                cast_records(records, schema)
            )
        else:
            tables = {
                _partition_id(dataset): extract_table(folder, *dataset)
                for dataset in datasets
            }
            folder.write_tables(cast_records(records, schema, "part"), tables)

    run_concurrently(folder.spark, write_batch, datasets_by_schema.values())


def _write_column_metadata(
    columns: DataFrame, schemas: Mapping[Dataset, list[Row]], folder: Folder
) -> DataFrame:
    metadata_rows = [
        column.asDict() | {"stored_name": name}
        for dataset_schema in schemas.values()
        for name, column in columns_by_stored_name(dataset_schema).items()
    ]
    schema = f"{columns.schema.toNullable().toDDL()}, stored_name string"
    return columns_table(folder).write_table(
        local_table(folder.spark, metadata_rows, schema)
    )
