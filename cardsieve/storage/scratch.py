"""Materialize intermediate results on shared storage so that they survive executor loss.

Results are written to uniquely named directories under ``spark.checkpoint.dir`` and deleted by the run that created them.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Row, SparkSession

from cardsieve.storage import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _create_app_scratch_folder(spark: SparkSession) -> str:
    """Create a directory on shared storage that is deleted on application exit. In local mode, a local disk suffices."""
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_root:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_root = f"file:{tempfile.gettempdir()}"
    fs, path = files.resolve_path(
        spark, files.generate_unique_name(f"{scratch_root}/cardsieve")
    )
    fs.mkdirs(path)
    fs.deleteOnExit(fs.makeQualified(path))
    return fs.makeQualified(path).toString()


def new_folder(spark: SparkSession) -> str:
    """Return a scratch path that is deleted when the enclosing ``scope`` exits or, without one, on application exit."""
    scope_dir = _scope.get()
    return (
        files.generate_unique_name(f"{scope_dir}/step")
        if scope_dir
        else _create_app_scratch_folder(spark)
    )


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. Write anything that must persist to a table within the block."""
    folder = _create_app_scratch_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, path = files.resolve_path(spark, folder)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, by default in the same session.

    This truncates lineage, gives the planner accurate size statistics and allows column pruning on each read.
    """
    spark = spark or rows.sparkSession
    location = f"{new_folder(spark)}/rows"
    files.parquet_writer(rows).save(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_with_metrics(
    rows: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, Row]:
    """Materialize ``rows`` and return the result with a row of aggregate metrics computed from it."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.selectExpr(*metric_exprs).first()
