"""Test helpers for writing small input tables, reading job output, and comparing rows."""

import csv
import importlib
import importlib.util
import math
import re
import warnings
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from io import BytesIO, StringIO
from pathlib import Path
from zipfile import ZipFile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rivalgauge.jobs import discover_jobs
from rivalgauge.sources.tables import SCHEMAS


def at(minutes=0, day=datetime(2025, 10, 3, tzinfo=UTC)):
    """Return the timestamp `minutes` after `day`, which defaults to a day in the run month."""
    return day + timedelta(minutes=minutes)


def arrow_table(name, rows):
    """Build an Arrow input table from dicts or tuples. Tuples may omit trailing columns."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder, **tables):
    """Write each table as one Parquet file in `folder`."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return folder


def stored(path):
    """Read a Parquet file or directory as a list of dicts, without Spark."""
    return pq.read_table(path).to_pylist()


def input_rows(folder, name):
    """Read an input table as a list of dicts."""
    return stored(Path(folder) / f"{name}.parquet")


def csv_rows(folder):
    """Read a CSV dataset without Spark and return its shared header and records in file order."""
    headers, records = set(), []
    for part_file in sorted(Path(folder).glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        headers.add(tuple(header))
        records += rows
    (header,) = headers
    return list(header), records


def archive(*files):
    """Build ZIP archive bytes from (path, text) pairs. Duplicate paths are allowed."""
    buffer = BytesIO()
    with warnings.catch_warnings(action="ignore"), ZipFile(buffer, "w") as zip_file:
        for path, text in files:
            zip_file.writestr(path, text)
    return buffer.getvalue()


def members(path):
    """Read the ZIP archive at `path` into a mapping of member path to text."""
    with ZipFile(path) as zip_file:
        return {name: zip_file.read(name).decode() for name in zip_file.namelist()}


def run_duckdb(folder, sql):
    """Run `sql` in DuckDB over the input tables in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path / "*" if path.is_dir() else path)).to_view(
                path.stem
            )
        return connection.sql(sql).to_arrow_table()


def get_job_sql(job):
    """Return a job's reference SQL from its sibling `_sql` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    module = importlib.util.find_spec(module_name) and importlib.import_module(
        module_name
    )
    return getattr(module, job.__name__.upper(), None)


def collect_rows(table):
    """Convert a DataFrame, an Arrow table, or a list of dicts or tuples to a list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row.values() if isinstance(row, dict) else row) for row in table]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a tolerance for floating-point rounding."""
    actual_rows, expected_rows = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_same, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :] + expected_rows[len(actual_rows) :]
    )[:3]


def assert_matches_sql(result, folder, sql):
    """Assert that column names, types and rows match those of `sql`, and return the row count."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_duckdb(folder, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected)
    return actual.num_rows


def run_selected_jobs(request, spark, inputs):
    """Run the jobs for a module's selected tests concurrently and yield futures by job name."""
    jobs = discover_jobs()
    tests = [item for item in request.session.items if item.module is request.module]
    job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_job(name):
        return jobs[name](spark, inputs).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_row_counts(df):
    """Return the row count of each shuffle stage of an already collected DataFrame."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return list(
        map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan.getvalue()))
    )


def _column_types(table):
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row):
    def to_exact_key(value):
        return repr(value.timestamp() if isinstance(value, datetime) else value)

    float_keys = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return [
        to_exact_key(value) for value in row if not isinstance(value, float)
    ], float_keys


def _same(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
