"""Tests that Arrow batches of workbooks and archives stay within a few MB for any task size."""

from functools import wraps

import pytest
from pyspark import AccumulatorParam
from pyspark.sql import functions as F

from rivalgauge.jobs import discover_jobs
from tests.support import archive, at, session_settings, write_tables

JOBS = discover_jobs()
SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MEGABYTE = 1 << 20


@pytest.fixture(scope="module")
def heavy(spark, tmp_path_factory):
    """Write 10 MB of workbooks, both standalone and archived, to be read by a single task."""
    xml = f"<workbook><notes>{'some words ' * 9000}</notes></workbook>"
    archive_bytes = archive(("a.twb", xml))
    ids = range(100)
    unused = (
        "csv_files",
        "date_rules",
        "export_manifest",
        "template_catalog",
        "current_catalog",
    )
    return write_tables(
        tmp_path_factory.mktemp("heavy"),
        workbooks=[(n, 1, "[ecommerce] Shops", "a.twb", at(), None, xml) for n in ids],
        workbook_archives=[(n, 1, "Shops.twbx", at(), archive_bytes) for n in ids],
        **{name: [] for name in unused},
    )


@pytest.fixture
def largest_batch(spark, monkeypatch):
    """Return an accumulator tracking the largest Arrow batch passed to Python, in bytes."""

    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, value1, value2):
            return max(value1, value2)

    max_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    df_class = type(spark.range(0))
    arrow_udf = F.arrow_udf
    map_in_arrow = df_class.mapInArrow

    def instrument(fn):
        @wraps(fn)
        def wrapper(*columns):
            max_bytes.add(sum(column.nbytes for column in columns))
            return fn(*columns)

        return wrapper

    def instrumented_map_in_arrow(df, fn, schema):
        return map_in_arrow(
            df, lambda batches: fn(map(record_batch_size, batches)), schema
        )

    record_batch_size = instrument(lambda batch: batch)
    monkeypatch.setattr(
        F, "arrow_udf", lambda dtype: lambda fn: arrow_udf(dtype)(instrument(fn))
    )
    monkeypatch.setattr(df_class, "mapInArrow", instrumented_map_in_arrow)
    spark.conf.unset(SETTING)
    return max_bytes


@pytest.mark.parametrize(
    "name",
    [
        "refresh_verification",
        "catalog_refresh",
        "workbook_packages",
        "template_delivery_run",
    ],
)
def test_arrow_batch_size_is_bounded(spark, heavy, largest_batch, name):
    JOBS[name](spark, heavy).collect()
    assert 0 < largest_batch.value < 3 * MEGABYTE


def test_user_configured_batch_size_is_respected(spark, heavy, largest_batch):
    with session_settings(spark, {SETTING: str(5 * MEGABYTE)}):
        JOBS["refresh_verification"](spark, heavy, refresh=False).collect()
    assert 4 * MEGABYTE < largest_batch.value < 6 * MEGABYTE
