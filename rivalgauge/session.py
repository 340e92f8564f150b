"""Utilities for Spark sessions, shared storage, checkpointing and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CLEAN_CHECKPOINTS_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
CONCURRENT_ACTIONS = 8

_SETTINGS_LOCK = threading.RLock()
_CANCEL_INTERVAL_SECONDS = 0.25

Item = TypeVar("Item")
Result = TypeVar("Result")


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local Spark session. No job depends on its settings."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8" if cores == "*" else str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        CLEAN_CHECKPOINTS_SETTING: "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("rivalgauge")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rivalgauge-"))
    return spark.sparkContext.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def checkpoint_and_aggregate(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, int]:
    """Checkpoint `df` and compute `agg_expr` in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, agg_expr.alias("figure")))
    return checkpointed_df, observation.get["figure"]


def checkpoint_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Checkpoint `df` and count the rows matching `condition` in the same pass."""
    return checkpoint_and_aggregate(df, count_if(condition))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def limit_python_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `BATCH_BYTES`, unless a size is already configured.

    Use this when rows contain entire files. Spark defaults to 64 MB batches, and every Python
    operator in every running task holds several copies of its batch. Rows above the limit are not
    split. The setting is not restored, because Spark only reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


@contextmanager
def time_limit(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """Cancel the block's Spark jobs and raise `TimeoutError` if they run past `seconds`.

    Pass `None` to disable the timeout. Jobs from other threads are unaffected.
    """
    if seconds is None:
        yield
        return
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    timed_out = threading.Event()
    finished = threading.Event()

    def cancel_on_timeout() -> None:
        # Cancel repeatedly, since a query may be between jobs when the timeout expires.
        while not finished.wait(
            _CANCEL_INTERVAL_SECONDS if timed_out.is_set() else seconds
        ):
            timed_out.set()
            sc.cancelJobsWithTag(job_tag)

    sc.addJobTag(job_tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set():
            raise TimeoutError(f"not finished after {seconds:g} seconds") from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(job_tag)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently so that small jobs can share the cluster."""
    pool = ThreadPoolExecutor(CONCURRENT_ACTIONS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
