"""Exact deduplication by a tree merge of sorted digest runs.

Each partition sorts its digests into runs with one record per distinct text. In every round, ``fan_in`` adjacent tree
nodes exchange and merge their runs, keeping the smallest ID for each text. Each round also splits the digest space into
``fan_in`` times as many range partitions (lanes), so every lane has its own binomial tree. There are always as many
merges as partitions, each about one partition in size, and no root ever holds the whole corpus. A text takes up one
record per run regardless of how many duplicates it has.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsieve.functions import exprs
from cardsieve.llm import corpus
from cardsieve.operators.relational import attach
from cardsieve.storage import scratch

# ``witness`` is an independent hash of the text and its length, used to detect digest collisions.
# The minimum ``rank`` identifies the document to keep.
_RECORD_DTYPE = np.dtype(
    [("digest", "S32"), ("witness", "<i8"), ("rank", "<i8"), ("copies", "<i8")]
)
_RUN_SCHEMA = "node bigint, lane bigint, run binary"
_COLLISION_MESSAGE = "different texts have the same SHA-256 digest"


def find_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest", fan_in: int = 8
) -> DataFrame:
    """Group rows with identical text and select the document to keep from each group.

    Every merge verifies that records with the same digest have the same secondary hash, and a final check compares the
    texts in each group byte for byte. A digest collision therefore raises an error instead of dropping a document.

    Null text is treated as an empty string. Duplicate rows are each counted and returned, with the same ``kept`` value.
    Rows with a null ID cannot be referenced and are dropped.

    Args:
        keep: which ``doc_id`` to keep in each group.
        fan_in: number of runs combined in each merge.

    Returns:
        ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` (the text's SHA-256 as bytes) for each row.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    # Bitwise NOT reverses the ID order and, unlike negation, cannot overflow.
    invert_op = "~" if keep == "largest" else ""
    texts_df = corpus.select_texts_with_id(docs)
    digests_df = scratch.materialize(
        texts_df.selectExpr(
            "doc_id",
            "unhex(sha2(text, 256)) AS digest",
            "xxhash64(text, octet_length(text)) AS witness",
        )
    )
    duplicate_groups_df = tree_merge_digests(
        digests_df.selectExpr("digest", "witness", f"{invert_op}doc_id AS rank"), fan_in
    )
    assignments_df = scratch.materialize(
        attach(digests_df, duplicate_groups_df, "digest").selectExpr(
            "doc_id",
            f"coalesce({invert_op}rank, doc_id) AS keep_id",
            "coalesce(copies, 1) AS group_size",
            "digest",
        )
    )
    _check_digest_collisions(
        corpus.filter_by_ids(
            texts_df, assignments_df.where("group_size > 1"), "left_semi"
        )
    )
    return assignments_df.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
    )


def tree_merge_digests(records_df: DataFrame, fan_in: int) -> DataFrame:
    """Return each duplicated ``digest`` with its minimum ``rank`` and its occurrence count (``copies``)."""
    num_partitions = records_df.rdd.getNumPartitions()
    runs = records_df.selectExpr("*", "spark_partition_id() AS node").mapInArrow(
        partial(_build_leaf_runs, fan_in), _RUN_SCHEMA
    )
    num_lanes = fan_in
    while num_lanes < num_partitions:
        num_lanes *= fan_in
        runs = runs.groupBy("node", "lane").applyInArrow(
            _make_merge_step(fan_in, num_lanes), _RUN_SCHEMA
        )
    return runs.groupBy("node", "lane").applyInArrow(
        _find_duplicate_digests, "digest binary, rank bigint, copies bigint"
    )


def _check_digest_collisions(duplicates_df: DataFrame) -> None:
    """Raise if different texts share a digest. Partial aggregation shuffles each distinct text only once per task."""
    text_counts_df = (
        duplicates_df.select("text")
        .distinct()
        .groupBy(*exprs("sha2(text, 256)"))
        .count()
    )
    if not text_counts_df.where("count > 1").isEmpty():
        raise ValueError(_COLLISION_MESSAGE)


def _merge_sorted_runs(records: np.ndarray) -> np.ndarray:
    """Merge concatenated runs into one sorted, deduplicated run. NumPy's stable sort detects and merges the runs."""
    records = records[np.argsort(records["digest"], kind="stable")]
    is_duplicate = records["digest"][1:] == records["digest"][:-1]
    if np.any(is_duplicate & (records["witness"][1:] != records["witness"][:-1])):
        raise ValueError(_COLLISION_MESSAGE)
    group_starts = np.flatnonzero(np.append(True, ~is_duplicate))
    run = records[group_starts]
    run["rank"], run["copies"] = np.minimum.reduceat(
        records["rank"], group_starts
    ), np.add.reduceat(records["copies"], group_starts)
    return run


def _merge_serialized_runs(runs: pa.Table) -> np.ndarray:
    return _merge_sorted_runs(
        np.frombuffer(b"".join(runs["run"].to_pylist()), _RECORD_DTYPE)
    )


def _partition_run(run: np.ndarray, parent_node: int, num_lanes: int) -> pa.RecordBatch:
    """Range-partition a run into the next round's lanes by the first four bytes of each digest."""
    lane_ids = run["digest"].astype("S4").view(">u4").astype(np.int64) * num_lanes >> 32
    unique_lanes, lane_starts = np.unique(lane_ids, return_index=True)
    serialized_runs = [
        run[start:end].tobytes() for start, end in pairwise([*lane_starts, len(run)])
    ]
    return pa.record_batch(
        {
            "node": np.full(len(unique_lanes), parent_node),
            "lane": unique_lanes,
            "run": serialized_runs,
        }
    )


def _build_leaf_runs(
    fan_in: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        records = np.ones(len(batch), _RECORD_DTYPE)
        for field in ("digest", "witness", "rank"):
            records[field] = batch[field].to_numpy(zero_copy_only=False)
        yield _partition_run(
            _merge_sorted_runs(records), batch["node"][0].as_py() // fan_in, fan_in
        )


def _make_merge_step(fan_in: int, num_lanes: int) -> Callable[[pa.Table], pa.Table]:
    def merge_and_partition(runs: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                _partition_run(
                    _merge_serialized_runs(runs),
                    runs["node"][0].as_py() // fan_in,
                    num_lanes,
                )
            ]
        )

    return merge_and_partition


def _find_duplicate_digests(runs: pa.Table) -> pa.Table:
    run = _merge_serialized_runs(runs)
    run = run[run["copies"] > 1]
    digests = pa.Array.from_buffers(
        pa.binary(32), len(run), [None, pa.py_buffer(run["digest"].tobytes())]
    )
    return pa.table(
        {
            "digest": digests.cast(pa.binary()),
            "rank": run["rank"].copy(),
            "copies": run["copies"].copy(),
        }
    )
