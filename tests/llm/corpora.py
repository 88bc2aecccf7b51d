"""Small test corpora. All text here is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.relational import create_literal_df
from tests.comparing import sample_folder

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that could collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row",
    "score",
    "size",
    "id",
    "words",
    "rank",
    "slot",
    "block",
    "language",
    "count",
    "pool",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "x",
    "İstanbul ẞ 日本語 語 😀 \x00 a\x1fb",
    "y" * 70_000,
)


def data_folder(scale: str = "sf0.01") -> str:
    return str(sample_folder(scale))


def stated(sql: str, folder: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "labels", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        result = connection.execute(sql)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(number_to_word(rng.randrange(vocab_size)) for _ in range(num_words))


def number_to_word(number: int) -> str:
    return "".join(
        "ba ke li mo nu ra se ti vo zu".split()[int(digit)] for digit in str(number)
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows, optionally followed by ``lang`` and ``source``."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    return create_literal_df(spark, DOCUMENT_SCHEMA, padded_rows).repartition(
        num_partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS),
        "map('k', 1) AS tags",
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.toArrow().to_pylist()}
