"""Helpers for reading corpus tables and joining per-document results back to their texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.relational import attach, first_row_per_key, fits_broadcast
from cardsieve.storage import scratch


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and drop rows with a null ``doc_id``, which cannot be referenced."""
    return select_texts(docs).where("doc_id IS NOT NULL")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_with_adaptive_broadcast(
    wide_df: DataFrame, narrow_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join rows containing text to a narrow numeric table, avoiding a shuffle of the text when it is safe to broadcast.

    The narrow table is materialized and counted. It is broadcast if it has at most ``spark.cardsieve.broadcastRows``
    rows; otherwise both sides are shuffled, and adaptive query execution splits skewed keys.
    """
    narrow_df, metrics = scratch.materialize_with_metrics(narrow_df, "count(*) AS rows")
    if fits_broadcast(wide_df.sparkSession, metrics["rows"]):
        return wide_df.join(F.broadcast(narrow_df), key, how)
    return attach(wide_df, narrow_df, key, how=how)


def filter_by_ids(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is (``left_semi``) or is not (``left_anti``) in ``ids_df``."""
    packed_df = docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS row")
    return join_with_adaptive_broadcast(
        packed_df, ids_df.select("doc_id"), "doc_id", how
    ).select("row.*")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each ``doc_id``, breaking ties deterministically on the other columns."""
    packed_df = docs.selectExpr("doc_id", "struct(*) AS row")
    return first_row_per_key(
        packed_df, ["doc_id"], "row.text DESC, to_json(row)"
    ).select("row.*")
