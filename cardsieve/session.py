"""Spark session configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from math import ceil
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Default settings for the CLI. They do not affect results.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every micro-batch reuses a few hundred generated classes; the default codegen cache would evict them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

TASK_ROWS_SETTING = "spark.cardsieve.taskRows"
_TASK_ROWS = 200_000
_MIN_SPLITS = "spark.sql.files.minPartitionNum"


def build_session(
    app_name: str = "cardsieve", settings: Mapping[str, str] | None = None
) -> SparkSession:
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def fork_session(
    spark: SparkSession,
    defaults: Mapping[str, str] | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a session with the same settings plus defaults and overrides, without affecting other threads' jobs."""
    forked = spark.newSession()
    inherited_conf = {
        name: value
        for name, value in spark.conf.getAll.items()
        if forked.conf.get(name, None) != value
    }
    missing_defaults = {
        name: value
        for name, value in (defaults or {}).items()
        if spark.conf.get(name, None) is None
    }
    # With artifact isolation, the session would recompile all generated code and use separate Python workers.
    for name, value in {
        **inherited_conf,
        **missing_defaults,
        **(overrides or {}),
        "spark.sql.artifact.isolation.enabled": "false",
    }.items():
        # The parent may hold application-level settings that were set too late to take effect; Spark rejects those.
        with suppress(AnalysisException):
            forked.conf.set(name, value)
    return forked


def moved(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a batch or streaming DataFrame to another session so that it runs with that session's settings."""
    if df.sparkSession is spark:
        return df
    view_name = f"moved_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def estimate_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Estimate the partition count for a shuffle that AQE cannot size, such as one feeding Python or a cache."""
    return min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        1 + row_count // rows_per_task,
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the number of transactions a task can be expected to sort in memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_TASK_ROWS)))


def min_sort_tasks(spark: SparkSession, row_count: int) -> int:
    """Return the minimum number of tasks needed to sort ``row_count`` rows without spilling."""
    return ceil(row_count / get_rows_per_task(spark))


def read_in_splits(
    spark: SparkSession, row_count: int, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read files totalling about ``row_count`` rows in splits small enough for a task to sort in memory.

    Spark sizes splits by bytes on disk, and 128 MB holds millions of transactions. A scan uses the split settings of
    the session that created it, regardless of which session executes it.
    """
    num_splits = min_sort_tasks(spark, row_count)
    if num_splits <= 1 or num_splits <= int(
        spark.conf.get(_MIN_SPLITS, None) or spark.sparkContext.defaultParallelism
    ):
        return read_fn(spark)
    return moved(
        read_fn(fork_session(spark, overrides={_MIN_SPLITS: str(num_splits)})), spark
    )


def in_background(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], object]
) -> Future:
    """Submit a Spark action to the thread pool, propagating the caller's job properties and scratch scope."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, wait for all of them, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [in_background(pool, spark, action) for action in actions]
    return [future.result() for future in futures]
