"""Stateful deduplication of streaming transactions."""

from pyspark.sql import DataFrame

from cardsieve.functions import exprs
from cardsieve.schemas import TRANSACTION_KEY
from cardsieve.sources.messages import decode_valid_messages
from cardsieve.storage.warehouse import Warehouse
from cardsieve.streaming.job import StreamJob

TRANSACTION = "seq bigint, card_id string, member_id string, amount double, postcode string, pos_id string, ts timestamp"
IS_MESSAGE = "seq IS NOT NULL"


def with_copy_counts(messages: DataFrame, counted: str = "true") -> DataFrame:
    """Union the messages with a cumulative count row for each duplicated transaction seen in the batch.

    ``dropDuplicates`` keeps an arbitrary row within a batch and sends all duplicates of a hot key to one task; a
    count aggregation avoids both. There is no watermark, because a duplicate can arrive weeks later and a late
    first occurrence must not be dropped.

    Args:
        counted: SQL predicate selecting the messages that count as occurrences of a transaction.
    """
    totals = (
        messages.where(counted)
        .groupBy(*TRANSACTION_KEY)
        .agg(*exprs("count(*) AS copies"))
        .where("copies > 1")
    )
    return messages.selectExpr("*", f"if({counted}, -1L, 0) AS copies").unionByName(
        totals, allowMissingColumns=True
    )


def deduplicate_batch(batch_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the key, ``seq`` and ``extra_columns`` of each new transaction's first occurrence.

    Expects a batch from ``with_copy_counts``. A transaction is new if the batch contains all of its counted
    occurrences, or has no count row for it.
    """
    first_exprs = (
        "min(seq) AS seq",
        *(f"min_by({column}, seq) AS {column}" for column in extra_columns),
    )
    agg_df = (
        batch_df.where("copies <> 0")
        .groupBy(*TRANSACTION_KEY)
        .agg(*exprs(*first_exprs, "sum(copies) AS earlier"))
    )
    return agg_df.where("earlier <= 0").drop("earlier")


class TransactionJob(StreamJob):
    """Base class for jobs that process deduplicated transactions."""

    details: tuple[str, ...] = ()
    relevant = "true"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_copy_counts(decode_valid_messages(stream).where(self.relevant))

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return deduplicate_batch(batch_df, *self.details)


class Deduplication(TransactionJob):
    """Writes the first occurrence of every transaction to a table."""

    name = "deduplication"
    details = ("member_id", "postcode", "pos_id")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.transactions = warehouse.table("streamed_transactions", TRANSACTION)

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.transactions.append(batch_df, label)
