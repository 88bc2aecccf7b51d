"""Bloom filters for pre-filtering a large table by key without shuffling it.

The keys go into a blocked Bloom filter: a broadcast table with one row per block (``_cell``), where a key sets one bit
in each word of its block. False positives are possible, so rows that pass still need an exact check.
The filter is capped at 32 MB. Beyond 20 million keys the false positive rate rises, but there are no false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions import exprs

MIGHT_MATCH = "_passes"
BLOOM_FILTER_BYTES_SETTING = "spark.cardsieve.sieveBytes"
_BLOOM_FILTER_BYTES = 4 << 20
_KEYS_PER_BLOCK = 40
_MAX_CELLS = 500_000
_STORED_ROW_BYTES = 20

_BIT_MASKS = {
    f"_word_{word}": f"shiftleft(1L, int(shiftrightunsigned(_sieved, {6 * word}) & 63))"
    for word in range(8)
}
_WORD_AGGREGATES = [f"bit_or({mask}) AS {word}" for word, mask in _BIT_MASKS.items()]
_MEMBERSHIP_TEST = f"coalesce({' AND '.join(f'({word} & {mask}) <> 0' for word, mask in _BIT_MASKS.items())}, false)"


def should_use_bloom_filter(spark: SparkSession, size: int) -> bool:
    """Return whether shuffling a table of ``size`` stored bytes costs more than building a Bloom filter."""
    return size >= int(
        spark.conf.get(BLOOM_FILTER_BYTES_SETTING, str(_BLOOM_FILTER_BYTES))
    )


def estimate_row_count(size: int) -> int:
    """Estimate the number of transactions in ``size`` stored bytes."""
    return size // _STORED_ROW_BYTES


def estimate_size_bytes(rows: int) -> int:
    """Estimate the stored size in bytes of ``rows`` transactions."""
    return rows * _STORED_ROW_BYTES


def split(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str], expected_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``build_side`` and definite non-matches. Rows with equal keys stay together.

    Args:
        build_side: the rows to build the filter from. Key types must match ``rows``, and keys should not be skewed.
        expected_count: the approximate number of keys, used only to size the filter.
    """
    flagged = mark(rows, build_side, keys, expected_count, MIGHT_MATCH)
    return flagged.where(MIGHT_MATCH).drop(MIGHT_MATCH), flagged.where(
        f"NOT {MIGHT_MATCH}"
    ).drop(MIGHT_MATCH)


def mark(
    rows: DataFrame,
    build_side: DataFrame,
    keys: Sequence[str],
    expected_count: int,
    name: str,
) -> DataFrame:
    """Add a boolean column that flags possible matches, so that one scan can serve several Bloom filters."""
    block_expr = _cell(expected_count)
    blocks = (
        build_side.selectExpr(_hash_expr(keys), f"{block_expr} AS _cell")
        .repartition("_cell")
        .groupBy("_cell")
    )
    joined = rows.selectExpr("*", _hash_expr(keys), f"{block_expr} AS _cell").join(
        F.broadcast(blocks.agg(*exprs(*_WORD_AGGREGATES))), "_cell", "left"
    )
    return joined.select(*rows.columns, F.expr(_MEMBERSHIP_TEST).alias(name))


def apply_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str], expected_count: int
) -> DataFrame:
    return split(rows, build_side, keys, expected_count)[0]


def build_bloom_filter_sql(
    rows: str, build_side: str, keys: Sequence[str], expected_count: int
) -> str:
    """Build a subquery for views that adds helper columns to ``rows``, including the ``MIGHT_MATCH`` flag."""
    block_expr = _cell(expected_count)
    return f"""(
        SELECT /*+ BROADCAST(cells) */ hashed.*, {_MEMBERSHIP_TEST} AS {MIGHT_MATCH}
        FROM (SELECT *, {_hash_expr(keys)} FROM {rows}) AS hashed
        LEFT JOIN (
            SELECT _cell, {", ".join(_WORD_AGGREGATES)}
            FROM (SELECT *, {block_expr} AS _cell FROM (SELECT {_hash_expr(keys)} FROM {build_side}) DISTRIBUTE BY _cell)
            GROUP BY _cell
        ) AS cells ON _cell = {block_expr})"""


def _hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)}) AS _sieved"


def _cell(expected_count: int) -> str:
    return f"pmod(xxhash64(_sieved), {min(1 + expected_count // _KEYS_PER_BLOCK, _MAX_CELLS)})"
