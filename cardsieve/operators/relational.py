"""Skew-resistant joins and per-key row selection."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_ROWS_SETTING = "spark.cardsieve.broadcastRows"
_BROADCAST_ROWS = 500_000
_NUM_SALTS = 32
# The largest window group limit that Spark, by default, applies before the shuffle.
_MAX_MAP_SIDE_LIMIT = 1000


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, with their row number in ``rank_col``.

    Spark also applies a small limit map-side, so few rows of a hot key are shuffled. A larger limit is first applied
    within salted partitions of each key.
    """

    def take_top_n(candidates: DataFrame, *salt_cols: str) -> DataFrame:
        rank = f"row_number() OVER (PARTITION BY {', '.join([*keys, *salt_cols])} ORDER BY {order_by}) AS {rank_col}"
        return candidates.selectExpr("*", rank).where(f"{rank_col} <= {n}")

    if n > _MAX_MAP_SIDE_LIMIT:
        salt = f"pmod(xxhash64(*), {df.sparkSession.conf.get('spark.sql.shuffle.partitions')}) AS _share"
        df = take_top_n(df.selectExpr("*", salt), "_share").drop("_share", rank_col)
    return take_top_n(df)


def first_row_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def attach(
    facts: DataFrame, dimension: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Equi-join a possibly skewed fact table to a dimension of any size.

    Spark broadcasts the dimension if it is small enough. Otherwise adaptive query execution (AQE) splits the skewed
    partitions, but only if both sides are shuffled for this join alone and no downstream operator relies on its
    partitioning. Adding a derived hash column to the join keys guarantees both.
    """
    key_hash = f"xxhash64({', '.join(keys)}) AS _key_hash"
    joined = facts.selectExpr("*", key_hash).join(
        dimension.selectExpr("*", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(_BROADCAST_ROWS))
    )


def join_dimension_to_stream(
    facts: DataFrame, dimension: DataFrame, key: str, unique: str
) -> DataFrame:
    """Left join a dimension like ``attach``, but to a stateful stream, where AQE cannot split skewed partitions.

    The dimension is counted once and broadcast if it fits. Otherwise it is replicated once per salt, and the facts
    are salted by hashing their ``unique`` column, which is deterministic across retries.
    """
    if fits_broadcast(facts.sparkSession, dimension.count()):
        return facts.join(F.broadcast(dimension), key, "left")
    salted = facts.selectExpr("*", f"pmod(xxhash64({unique}), {_NUM_SALTS}) AS _salt")
    replicated = dimension.selectExpr(
        "*", f"explode(sequence(0L, {_NUM_SALTS - 1})) AS _salt"
    )
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def without(df: DataFrame, excluded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``excluded``, using a null-safe left anti join."""
    excluded_keys = excluded.selectExpr(*(f"{key} AS _taken_{key}" for key in keys))
    return df.join(
        excluded_keys,
        F.expr(" AND ".join(f"{key} <=> _taken_{key}" for key in keys)),
        "left_anti",
    )


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of parameters or fitted values, embedded in the plan so it starts no Python worker."""
    fields = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows],
        to_arrow_schema(fields),
    )
    return spark.createDataFrame(table, fields)
