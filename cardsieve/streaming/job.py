"""Base class for streaming jobs, with checkpointing in the warehouse and idempotent micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardsieve import session
from cardsieve.sources.replay import Replay
from cardsieve.storage import scratch
from cardsieve.storage.buckets import MAX_LISTED_KEYS
from cardsieve.storage.warehouse import Warehouse

LIVE_TRIGGER_INTERVAL = "1 second"

Job = TypeVar("Job", bound="StreamJob")

# The state holds a key for every transaction ever seen, so store it on disk and use changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A batch this small reads tables only by explicit key lists, so all of its data fits in one task. Planning it for a
# single task runs each step as one Spark job.
_SMALL_BATCH_ROWS = MAX_LISTED_KEYS // 3
_SINGLE_TASK_SETTINGS = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class StreamJob(ABC):
    """A streaming job that builds its plan in ``prepare`` and handles each micro-batch in ``process``.

    Spark retries a batch that failed before its progress was checkpointed. The retry reuses the same label, and
    tables skip labels they have already committed, giving exactly-once semantics.
    """

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch before it is materialized for ``process``. Must use ``batch_df`` only once."""
        return batch_df

    @abstractmethod
    def process(self, batch_df: DataFrame, label: str) -> None:
        """Write the results of one micro-batch, using ``label`` as the idempotency key."""

    @property
    def replay_folder(self) -> str:
        return self.warehouse.path(f"replays/{self.name}")

    def start(
        self, stream: DataFrame, interval: str = LIVE_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start the streaming query, resuming from this job's checkpoint if one exists."""
        # Every state partition is opened and committed in every batch, so default to one partition per core.
        partitions = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        return (
            self.prepare(
                session.moved(
                    stream,
                    session.fork_session(
                        self.spark, defaults=_STATE_STORE_SETTINGS | partitions
                    ),
                )
            )
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", self.warehouse.path(f"checkpoints/{self.name}")
            )
            .trigger(processingTime=interval)
            .foreachBatch(self._run_batch)
            .start()
        )

    @contextmanager
    def running(
        self, stream: DataFrame, interval: str = "0 seconds"
    ) -> Iterator[StreamingQuery]:
        """Run the query for the duration of a ``with`` block, by default with no delay between batches."""
        query = self.start(stream, interval)
        try:
            yield query
        finally:
            query.stop()

    def run(self: Job, replay: Replay) -> Job:
        """Process the remaining input of a replay."""
        with self.running(replay.stream) as query:
            replay.feed(query)
        return self

    @cached_property
    def _one_task_session(self) -> SparkSession:
        return session.fork_session(self.spark, overrides=_SINGLE_TASK_SETTINGS)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart under a new checkpoint, so include the query ID to keep labels unique.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch.scope(self.spark):
            # Materialize the batch so its stateful plan runs once. Large batches then use adaptive query execution.
            materialized_df = scratch.materialize(
                self.condense(batch_df), self._one_task_session
            )
            if materialized_df.count() > _SMALL_BATCH_ROWS:
                materialized_df = session.moved(materialized_df, self.spark)
            self.process(materialized_df, f"{query_id[:13]}-{batch_id}")
