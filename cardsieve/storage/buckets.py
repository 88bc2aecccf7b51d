"""Hash bucketing by column, which keeps the cost of looking up a few keys independent of the dataset size."""

from dataclasses import dataclass
from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions import exprs
from cardsieve.operators import sieve
from cardsieve.operators.relational import attach, create_literal_df
from cardsieve.session import min_sort_tasks, get_rows_per_task
from cardsieve.storage import files, scratch

BUCKET_BYTES_SETTING = "spark.cardsieve.bucketBytes"
_BUCKET_BYTES = 64 << 20
_MAX_BUCKETS = 1 << 12
_SHARDS_PER_BUCKET = 4
_CHUNKS_PER_SHARD = 4
_SAMPLES_PER_CHUNK = 64
MAX_LISTED_KEYS = 5000
# Rows with this column are already co-located by bucket and are written without another shuffle.
SHARD = "_bucket_share"
# Spark's default size estimate for a source of unknown size.
_UNKNOWN_SIZE = 2**63 - 1


@dataclass(frozen=True)
class KeyFilter:
    """A filter on the non-null keys in a string or integer column of a materialized DataFrame.

    Up to ``MAX_LISTED_KEYS`` keys are collected into a predicate that is pushed down to the Parquet scan. For larger
    key sets, only the bucket IDs are collected, and rows are filtered with a Bloom filter and a semi join.

    Attributes:
        is_exact: if false, skip the semi join. For callers that join on the column anyway and so ignore other keys.
    """

    rows: DataFrame
    column: str
    is_exact: bool = True

    @property
    def are_few(self) -> bool:
        return self._listed is not None

    def folders(self, folder: str, count: int) -> list[str]:
        """Return the directories that may contain the keys in a dataset with ``count`` buckets."""
        if count == 1:
            return [folder]
        return [
            _bucket_folder(folder, bucket)
            for bucket in {bucket % count for bucket in self._buckets}
        ]

    def narrow(self, df: DataFrame) -> DataFrame:
        if self._listed is not None:
            return df.where(
                f"{self.column} IN ({', '.join(map(_to_sql_literal, self._listed)) or 'NULL'})"
            )
        if sieve.should_use_bloom_filter(df.sparkSession, estimate_input_bytes(df)):
            df = sieve.apply_bloom_filter(
                df, self._distinct, [self.column], self._summary["keys"]
            )
        if not self.is_exact:
            return df
        return attach(df, self._distinct, self.column, how="left_semi").select(
            df.columns
        )

    @cached_property
    def _distinct(self) -> DataFrame:
        return self.rows.select(self.column).dropna().distinct()

    @cached_property
    def _listed(self) -> dict[str | int, int] | None:
        key_buckets = (
            self._distinct.selectExpr("*", _bucket(self.column, _MAX_BUCKETS))
            .limit(MAX_LISTED_KEYS + 1)
            .collect()
        )
        return dict(key_buckets) if len(key_buckets) <= MAX_LISTED_KEYS else None

    @cached_property
    def _buckets(self) -> set[int]:
        if self._listed is not None:
            return set(self._listed.values())
        return set(self._summary["buckets"])

    @cached_property
    def _summary(self) -> Row:
        buckets_expr = f"collect_set({_bucket(self.column, _MAX_BUCKETS)}) AS buckets"
        return self.rows.selectExpr(
            buckets_expr, f"approx_count_distinct({self.column}) AS keys"
        ).first()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the largest file source in the DataFrame's logical plan."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    leaves = [leaves.apply(index) for index in range(leaves.size())]
    sizes = (
        leaf.relation().sizeInBytes()
        for leaf in leaves
        if leaf.nodeName() == "LogicalRelation"
    )
    return max((size for size in sizes if size < _UNKNOWN_SIZE), default=0)


def choose_bucket_count(spark: SparkSession, size: int) -> int:
    """Return a power-of-two bucket count, so a key's bucket can be derived from its bucket under ``_MAX_BUCKETS``."""
    bucket_bytes = int(spark.conf.get(BUCKET_BYTES_SETTING, str(_BUCKET_BYTES)))
    return min(1 << (size // bucket_bytes).bit_length(), _MAX_BUCKETS)


def repartition_by_shard(
    rows: DataFrame, column: str, *dedup_columns: str
) -> DataFrame:
    """Repartition rows into bucket shards, so that deduplication and the write share a single shuffle.

    Duplicates match on ``column`` and ``dedup_columns`` and get the same ``SHARD``. Hot keys are salted across as many
    shards as needed. The input is returned unchanged if it fits in one bucket, or if it has heavily duplicated rows,
    which are better reduced before a shuffle.
    """
    spark = rows.sparkSession
    num_buckets = choose_bucket_count(spark, estimate_input_bytes(rows))
    if num_buckets == 1:
        return rows
    row_count = rows.count()
    num_tasks = max(
        spark.sparkContext.defaultParallelism, min_sort_tasks(spark, row_count)
    )
    num_shards = num_buckets * max(_SHARDS_PER_BUCKET, ceil(num_tasks / num_buckets))
    hashed_df = rows.selectExpr(
        "*",
        f"xxhash64({column}) AS _key",
        f"xxhash64({', '.join(dedup_columns)}) AS _copy",
    )
    fraction = min(
        1.0, num_shards * _CHUNKS_PER_SHARD * _SAMPLES_PER_CHUNK / max(row_count, 1)
    )
    sample_counts_df = (
        hashed_df.select("_key", "_copy")
        .sample(fraction=fraction, seed=1)
        .groupBy("_key", "_copy")
        .count()
    )
    agg_exprs = exprs(
        f"ceil(sum(count) / {_SAMPLES_PER_CHUNK}) AS pieces", "max(count) AS copies"
    )
    hot_keys = (
        sample_counts_df.groupBy("_key").agg(*agg_exprs).where("pieces > 1").collect()
    )
    if any(key["copies"] > _SAMPLES_PER_CHUNK for key in hot_keys):
        return rows
    salt_counts_df = create_literal_df(
        spark, "_key bigint, _pieces bigint", (key[:2] for key in hot_keys)
    )
    shard_expr = f"int((pmod(_key, {num_shards}) + pmod(_copy, coalesce(_pieces, 1))) % {num_shards}) AS {SHARD}"
    sharded_df = hashed_df.join(F.broadcast(salt_counts_df), "_key", "left").select(
        *rows.columns, F.expr(shard_expr)
    )
    return sharded_df.repartitionById(num_shards, SHARD)


def colocate_by_bucket(rows: DataFrame, column: str, in_place: DataFrame) -> DataFrame:
    """Materialize ``rows`` co-located by bucket and union with ``in_place``, a direct read of a bucketed dataset."""
    num_buckets = choose_bucket_count(
        rows.sparkSession,
        max(estimate_input_bytes(rows), estimate_input_bytes(in_place)),
    )
    shard_column = {SHARD: F.expr(_bucket(column, num_buckets))}
    shuffled_df = scratch.materialize(
        rows.withColumns(shard_column).hint("rebalance", SHARD)
    )
    return in_place.withColumns(shard_column).unionByName(shuffled_df)


def write(
    rows: DataFrame,
    folder: str,
    column: str | None,
    count: int,
    is_gathered: bool = False,
) -> None:
    """Write Parquet in ``count`` buckets, each sorted by ``column``. Adaptive query execution splits skewed buckets."""
    if count == 1:
        _create_writer(rows).save(folder)
        return
    bucketed_df = rows.selectExpr("*", f"{_bucket(column, count)} AS _bucket")
    if not is_gathered:
        bucketed_df = bucketed_df.hint("rebalance", "_bucket")
    _create_writer(bucketed_df.sortWithinPartitions("_bucket", column)).partitionBy(
        "_bucket"
    ).save(folder)
    for bucket in range(count):
        files.make_folder(rows.sparkSession, _bucket_folder(folder, bucket))


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer with task-sized row groups, since readers cannot split them. Open pages count at uncompressed size."""
    return files.parquet_writer(rows).option(
        "parquet.block.size",
        2 * sieve.estimate_size_bytes(get_rows_per_task(rows.sparkSession)),
    )


def _to_sql_literal(key: str | int) -> str:
    """Format a key as a SQL literal. Keys come from untrusted messages, so non-alphanumeric strings are hex-encoded."""
    if isinstance(key, int):
        return f"{key}L"
    return f"'{key}'" if key.isalnum() else f"string(X'{key.encode().hex()}')"


def _bucket(column: str, count: int) -> str:
    return f"pmod(xxhash64({column}), {count})"


def _bucket_folder(folder: str, bucket: int) -> str:
    return f"{folder}/_bucket={bucket}"
