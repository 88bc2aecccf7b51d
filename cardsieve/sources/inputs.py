"""Readers for the directory of input tables used by the jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas
from cardsieve.operators import sieve
from cardsieve.session import read_in_splits
from cardsieve.sources import feeds
from cardsieve.sources.feeds import Feed
from cardsieve.storage import buckets, files


@dataclass(frozen=True)
class Inputs:
    """Reads input tables from ``<folder>/<table>.parquet``, which may be a single file or a directory.

    The transaction history and the two dimension tables may instead be ``<table>.csv`` in their feed's format.
    """

    spark: SparkSession
    folder: str

    def history(self) -> DataFrame:
        def read_transactions(spark: SparkSession) -> DataFrame:
            return Inputs(spark, self.folder)._read_feed(
                "card_transactions", feeds.TRANSACTIONS
            )

        history_df = read_transactions(self.spark)
        if self._has("card_transactions"):
            history_df = read_in_splits(
                self.spark,
                sieve.estimate_row_count(buckets.estimate_input_bytes(history_df)),
                read_transactions,
            )
        return _spread(history_df, "transaction_dt", "amount")

    def history_label(self) -> str:
        """Return an idempotency label for the history files, so they are reloaded only when they change."""
        return "history-" + self.fingerprint("card_transactions")

    def fingerprint(self, table: str) -> str:
        extension = "parquet" if self._has(table) else "csv"
        return files.fingerprint(self.spark, f"{self.folder}/{table}.{extension}")

    def members(self) -> DataFrame:
        return self._read_feed("card_members", feeds.MEMBERS)

    def scores(self) -> DataFrame:
        return self._read_feed("member_scores", feeds.SCORES)

    def postcodes(self) -> DataFrame:
        return self._read("postcodes", schemas.POSTCODE)

    def topic(self) -> DataFrame:
        """Read the archived topic records without repartitioning."""
        return self._read("pos_messages", schemas.RECORD)

    def records(self) -> DataFrame:
        """Read the archived topic records, repartitioned if needed for parallel decoding."""
        return _spread(self.topic(), "seq")

    def archived_lines(self, feed: Feed) -> DataFrame:
        return self._read(feed.archive, schemas.DUMP_LINE)

    def data_lines(self, feed: Feed) -> DataFrame:
        return self.archived_lines(feed).where(f"NOT {feed.is_header}").drop("line_no")

    def delivered(self, feed: Feed) -> DataFrame:
        return feeds.parse(self.data_lines(feed), feed)

    def restarts(self) -> list[int]:
        """Return the last ``seq`` of each interrupted legacy job run, or an empty list if there is no restart log."""
        runs = (
            self._read("legacy_restarts", schemas.RESTART).collect()
            if self._has("legacy_restarts")
            else []
        )
        return [last_seq for _, last_seq in sorted(runs)]

    def rebuilds(self) -> DataFrame | None:
        """Read the lookup rebuild schedule, or return None if there is none."""
        return (
            self._read("lookup_rebuilds", schemas.REBUILD)
            if self._has("lookup_rebuilds")
            else None
        )

    def _has(self, table: str) -> bool:
        return bool(files.find(self.spark, self.folder, f"{table}.parquet"))

    def _read_feed(self, table: str, feed: Feed) -> DataFrame:
        if self._has(table):
            return self._read(table, feed.schema)
        lines_df = feeds.read_lines(self.spark.read, f"{self.folder}/{table}.csv", feed)
        return feeds.parse(feeds.require_valid_quoting(lines_df), feed).select(
            feed.columns
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")


def _spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns`` only if there are too few partitions to keep the cores busy during parsing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *columns)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )
