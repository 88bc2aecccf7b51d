"""Incremental upserts of CSV transaction dumps into the ledger."""

from pyspark.sql import DataFrame

from cardsieve.functions import exprs
from cardsieve.operators import transactions
from cardsieve.session import run_concurrently
from cardsieve.sources import feeds
from cardsieve.storage.warehouse import Warehouse
from cardsieve.streaming.job import StreamJob

_CHANGE_TYPES = ("inserted", "updated", "unchanged")


class DumpIngestion(StreamJob):
    """Upserts the files of a ``feeds.read_lines`` stream into the ledger and records row counts per delivery.

    The ledger ranks delivered rows by date and content rather than ingestion order, so a delivery may span any
    number of micro-batches.
    """

    name = "dump_ingestion"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._ledger = warehouse.ledger()
        self._receipts = warehouse.table(
            "delivery_receipts", "delivered_on date, parsed bigint, unkeyed bigint"
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        postings = feeds.parse(batch_df, feeds.TRANSACTIONS)
        delivery_counts = transactions.validate_postings(postings).groupBy(
            "delivered_on"
        )
        delivery_counts = delivery_counts.agg(
            *exprs("count(*) AS parsed", "count(reason) AS unkeyed")
        )
        rejected_df = feeds.build_quarantine_rows(
            batch_df, transactions.unkeyed(postings)
        )
        run_concurrently(
            self.spark,
            lambda: self._ledger.deliver(
                transactions.deduplicate_per_delivery(postings), label
            ),
            lambda: self._receipts.append(delivery_counts, label),
            lambda: self.warehouse.quarantine_batch(
                "ingested_transactions", rejected_df, label
            ),
        )

    def delivery_log(self) -> DataFrame:
        """Count each delivery's parsed rows by outcome, relative to the ledger state after earlier deliveries."""
        ledger = self.warehouse.ledger()
        changelog = transactions.build_delivery_changelog(
            ledger.history.read(), ledger.deliveries.read()
        )
        changes = changelog.where("delivered_on IS NOT NULL").select(
            "delivered_on", "change"
        )
        totals = (
            changes.unionByName(self._receipts.read(), allowMissingColumns=True)
            .groupBy("delivered_on")
            .agg(
                *exprs("sum(parsed) AS parsed", "sum(unkeyed) AS unkeyed"),
                *exprs(
                    *(
                        f"count_if(change = '{change}') AS {change}"
                        for change in _CHANGE_TYPES
                    )
                ),
            )
        )
        duplicate_count_expr = (
            f"parsed - unkeyed - {' - '.join(_CHANGE_TYPES)} AS collapsed"
        )
        return totals.selectExpr(
            "delivered_on", "parsed", "unkeyed", duplicate_count_expr, *_CHANGE_TYPES
        )
