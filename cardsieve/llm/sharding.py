"""Assign rows to shards using Maglev consistent hashing.

See Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016). Shards fill a prime-sized
lookup table round-robin, each following its own permutation of the slots. Slot counts per shard differ by at most one,
and adding or removing a shard reassigns few other slots. The table depends only on the parameters and is broadcast,
so assigning a row takes one hash and one lookup, with no shuffle.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.storage import files

# The broadcast table has two integers per slot, so this limits it to a few dozen megabytes.
MAX_SLOTS = 1 << 21


def assign_slots(shards: Iterable[int], slots: int) -> list[int]:
    """Return the shard assigned to each slot. ``slots`` must be prime so that every stride visits all slots."""
    shards = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % divisor == 0 for divisor in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(shards) <= slots:
        raise ValueError(
            "there must be at least one shard, and no more shards than slots"
        )
    owners: list[int | None] = [None] * slots
    for shard, preferences in islice(
        cycle([(shard, _slot_preferences(shard, slots)) for shard in shards]), slots
    ):
        owners[next(slot for slot in preferences if owners[slot] is None)] = shard
    return owners


def build_lookup_table(
    spark: SparkSession, shards: Iterable[int], slots: int
) -> DataFrame:
    """Return the ``assign_slots`` mapping as ``slot`` and ``shard`` rows, exploded from a single literal."""
    owners = F.split(F.lit(",".join(map(str, assign_slots(shards, slots)))), ",").cast(
        "array<int>"
    )
    return spark.range(1, numPartitions=1).select(
        F.posexplode(owners).alias("slot", "shard")
    )


def assign_shards(
    df: DataFrame,
    shards: int | Iterable[int] = 64,
    key: str = "doc_id",
    slots: int = 65_537,
) -> DataFrame:
    """Add a ``shard`` column based on the hash of ``key``, replacing any existing column of that name.

    Rows with equal keys go to the same shard, as do all rows with a null key. No rows are dropped, and the document
    text is never inspected.

    Args:
        shards: Number of shards, or explicit shard IDs.
        slots: Lookup table size, which must be prime. Keep it constant when adding or removing shards, and more than
            100 times the shard count.
    """
    lookup_df = build_lookup_table(
        df.sparkSession, range(shards) if isinstance(shards, int) else shards, slots
    )
    keyed_df = df.select(
        F.struct("*").alias("row"),
        F.pmod(F.xxhash64(key), F.lit(slots)).cast("int").alias("slot"),
    )
    sharded_df = keyed_df.join(F.broadcast(lookup_df), "slot")
    return sharded_df.select(
        F.col("row").withField("shard", F.col("shard")).alias("row")
    ).select("row.*")


def write_shards(sharded_df: DataFrame, location: str) -> None:
    """Write rows to a new directory as Parquet, partitioned by ``shard``.

    Adaptive query execution splits large shards across multiple tasks and files.
    """
    files.parquet_writer(sharded_df.hint("rebalance", "shard")).partitionBy(
        "shard"
    ).save(location)


def _slot_preferences(shard: int, slots: int) -> Iterator[int]:
    digest = sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + step * stride) % slots for step in range(slots))
