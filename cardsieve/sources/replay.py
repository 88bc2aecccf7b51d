"""Replay archived input through the streaming jobs in its original order."""

from collections import deque
from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions import exprs
from cardsieve.functions.numbers import bucket_index
from cardsieve.operators.relational import attach, create_literal_df
from cardsieve.sources import feeds, topic
from cardsieve.sources.feeds import Feed
from cardsieve.storage import files

SEGMENTS_SETTING = "spark.cardsieve.replaySegments"
_MIN_SEGMENTS = 2
_RECORDS_PER_CORE = 500_000
_MIN_RECORDS_PER_FILE = 5_000
_LOWEST_SEQ = -(2**63)

# Takes a new staging directory and the high-water marks of previous staging runs, if any. Writes the remaining archive
# data to the directory and returns its high-water marks, or None if there is nothing new to stage.
_Stage = Callable[[str, DataFrame | None], DataFrame | None]


class Replay:
    """Stages an archive in numbered segments and moves them one at a time into the source directory of ``stream``.

    Each segment is a directory of files and becomes one micro-batch. Like Spark's streaming checkpoints, this
    requires a file system with atomic directory renames. A replay in the same directory resumes where the previous
    one stopped, then processes any data added to the archive since.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stage: _Stage,
        read_stream: Callable[[str], DataFrame],
        order: Callable[[str], object] = str,
    ):
        def list_staged_dirs() -> list[str]:
            markers = files.find(spark, folder, "staged-*/covered/_SUCCESS")
            return [marker.removesuffix("/covered/_SUCCESS") for marker in markers]

        progress_paths = [f"{staged_dir}/covered" for staged_dir in list_staged_dirs()]
        new_dir = files.generate_unique_name(f"{folder}/staged")
        if (
            progress_df := stage(
                new_dir, spark.read.parquet(*progress_paths) if progress_paths else None
            )
        ) is not None:
            files.parquet_writer(progress_df).save(f"{new_dir}/covered")
        segment_paths = [
            path
            for staged_dir in list_staged_dirs()
            for path in files.find(spark, staged_dir, "*=*")
        ]
        self.waiting = deque(
            sorted((order(path.rsplit("=", 1)[1]), path) for path in segment_paths)
        )
        self._spark = spark
        self._watched = f"{folder}/watched"
        files.make_folder(spark, self._watched)
        self.stream = read_stream(self._watched)

    def step(self, query: StreamingQuery) -> None:
        """Publish the next segment, if any, and block until the query has processed all available input."""
        if self.waiting:
            _, segment_path = self.waiting.popleft()
            _, staging_name, segment_name = segment_path.rsplit("/", 2)
            files.make_folder(self._spark, f"{self._watched}/{staging_name}")
            files.move(
                self._spark,
                segment_path,
                f"{self._watched}/{staging_name}/{segment_name}",
            )
        query.processAllAvailable()

    def feed(self, query: StreamingQuery, until: object = None) -> None:
        """Process all pending segments, or only those that start before ``until``."""
        query.processAllAvailable()
        while self.waiting and (until is None or self.waiting[0][0] < until):
            self.step(query)


def replay_topic(
    records_df: DataFrame,
    folder: str,
    at_least: int = 1,
    split_points: Sequence[int] = (),
) -> Replay:
    """Replay archived records in contiguous ``seq`` ranges. A larger archive gets more segments, not larger ones.

    Args:
        at_least: target minimum number of segments.
        split_points: ``seq`` values at which a new segment must start.
    """
    spark = records_df.sparkSession

    def stage_new_records(
        location: str, progress_df: DataFrame | None
    ) -> DataFrame | None:
        next_seq, staged_count = (
            (_LOWEST_SEQ, 0)
            if progress_df is None
            else progress_df.selectExpr("max(last) + 1", "sum(size)").first()
        )
        is_new = f"seq >= {next_seq}L"
        new_count, old_count, max_seq = records_df.selectExpr(
            f"count_if({is_new})", f"count_if(NOT {is_new})", "max(seq)"
        ).first()
        if old_count > staged_count:
            raise ValueError(
                f"the archive has gained records before seq {next_seq}, which {folder} has already passed"
            )
        if not new_count:
            return None
        new_df = records_df.where(is_new)
        parallelism = spark.sparkContext.defaultParallelism
        segments_by_size = ceil(new_count / (_RECORDS_PER_CORE * parallelism))
        num_segments = max(
            at_least,
            segments_by_size,
            int(spark.conf.get(SEGMENTS_SETTING, str(_MIN_SEGMENTS))),
        )
        probabilities = ", ".join(
            f"{index / num_segments}D" for index in range(num_segments)
        )
        quantiles = new_df.selectExpr(
            f"approx_percentile(seq, array({probabilities}), {100 * num_segments})"
        ).first()[0]
        boundaries = [
            f"{seq}L" for seq in sorted({next_seq, *quantiles[1:], *split_points})
        ]
        from_seq_expr = f"element_at(array({', '.join(boundaries)}), {bucket_index(boundaries, 'seq')}) AS from_seq"
        # Target one file per core in each segment, regardless of the number of input files.
        records_per_file = max(
            _MIN_RECORDS_PER_FILE, ceil(new_count / (num_segments * parallelism))
        )
        writer = files.parquet_writer(new_df.selectExpr("*", from_seq_expr)).option(
            "maxRecordsPerFile", records_per_file
        )
        writer.partitionBy("from_seq").save(location)
        return create_literal_df(
            spark, "last bigint, size bigint", [(max_seq, new_count)]
        )

    return Replay(
        spark,
        folder,
        stage_new_records,
        lambda source_dir: topic.read_folder(spark, source_dir),
        order=int,
    )


def replay_deliveries(archived_lines_df: DataFrame, folder: str, feed: Feed) -> Replay:
    """Replay archived CSV files, one delivery per segment."""
    spark = archived_lines_df.sparkSession
    file_key = ("delivered_on", "file_name")

    def stage_new_lines(
        location: str, progress_df: DataFrame | None
    ) -> DataFrame | None:
        new_df = archived_lines_df
        if progress_df is not None:
            last_staged_df = progress_df.groupBy(*file_key).agg(
                *exprs("max(last) AS last")
            )
            new_df = (
                attach(new_df, last_staged_df, *file_key)
                .where("last IS NULL OR line_no > last")
                .drop("last")
            )
            if new_df.isEmpty():
                return None
        feeds.restore_files(new_df, location, feed)
        return new_df.groupBy(*file_key).agg(*exprs("max(line_no) AS last"))

    return Replay(
        spark,
        folder,
        stage_new_lines,
        lambda source_dir: feeds.read_lines(spark.readStream, source_dir, feed),
    )
