"""Parquet tables with atomic, idempotent writes and key-based reads.

Every write creates a new subdirectory (a *part*) and becomes visible once a small *commit* file lists the parts that
now make up the table. Readers therefore get snapshot isolation and never list superseded parts. A write may carry a
*label*, an idempotency key such as a micro-batch ID; a write whose label was recently committed is skipped.

Size-tiered compaction keeps the number of parts logarithmic, and a large part is rewritten only after more than its own
size has been added. A table supports one writer at a time. An instance reads the snapshot from its first use or its
last write; create a new instance to see later commits from other writers.
"""

import json
from collections.abc import Mapping, Sequence
from functools import cached_property, partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsieve.operators import sieve
from cardsieve.operators.relational import first_row_per_key, without
from cardsieve.session import read_in_splits
from cardsieve.storage import buckets, files, retention
from cardsieve.storage.buckets import KeyFilter

_MAX_RETAINED_LABELS = 100


class Part(NamedTuple):
    """A data subdirectory, with the highest ``version`` it contains and its ``size`` in bytes."""

    name: str
    version: int
    size: int
    buckets: int


class _Commit(NamedTuple):
    version: int = 0
    parts: Sequence[Part] = ()
    labels: Mapping[str, int] = {}
    notes: Mapping[str, object] = {}


class Table:
    """A versioned table that supports overwrite and append.

    Args:
        cluster_by: the string or integer column used to bucket large parts, enabling reads by ``KeyFilter``.
    """

    MERGE_EVERY = 8
    _BOOKKEEPING = "_version bigint"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        cluster_by: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.cluster_by = cluster_by

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._commit.version

    @property
    def parts(self) -> Sequence[Part]:
        return self._commit.parts

    @property
    def notes(self) -> Mapping[str, object]:
        """The latest commit's metadata, such as source table lineage. An overwrite resets it."""
        return self._commit.notes

    @property
    def last_label(self) -> str:
        return next(reversed(self._commit.labels), "")

    def has(self, label: str) -> bool:
        return label in self._commit.labels

    def version_of(self, label: str) -> int:
        """Return the version committed under ``label``, or the next version if the label is unknown."""
        return self._commit.labels.get(label, self.version + 1)

    def replace(
        self,
        rows: DataFrame,
        label: str = "",
        notes: Mapping[str, object] | None = None,
    ) -> None:
        self._write(
            self._stored(rows),
            label,
            notes=notes,
            replacing=True,
            is_gathered=buckets.SHARD in rows.columns,
        )

    def append(self, rows: DataFrame, label: str = "") -> None:
        self._write(self._stored(rows), label)

    def annotate(self, notes: Mapping[str, object]) -> None:
        """Merge ``notes`` into the existing notes in a metadata-only commit."""
        self._publish(
            self._commit._replace(
                version=self.version + 1, notes={**self.notes, **notes}
            )
        )

    def read(self, key_filter: KeyFilter | None = None, before: str = "") -> DataFrame:
        """Read the table, optionally restricted to the keys in ``key_filter``.

        When retrying the latest write, pass its label as ``before`` to read the same snapshot as the first attempt.
        """
        parts = [part for part in self.parts if part.version < self.version_of(before)]
        return self._current(parts, key_filter).select(self._columns)

    def written_by(self, label: str) -> DataFrame:
        version = self.version_of(label)
        matching_parts = [part for part in self.parts if part.version >= version][:1]
        return (
            self.scan(matching_parts)
            .where(f"_version = {version}")
            .select(self._columns)
        )

    def written_since(self, version: int) -> DataFrame:
        return self.scan([part for part in self.parts if part.version > version]).where(
            f"_version > {version}"
        )

    def scan(
        self, parts: Sequence[Part], key_filter: KeyFilter | None = None
    ) -> DataFrame:
        """Read the raw rows of ``parts``, each with the ``_version`` of the write that added it."""
        if key_filter and key_filter.column != self.cluster_by:
            raise ValueError(f"{self.location} is not laid out by {key_filter.column}")
        if not parts:
            return self._open([], self.spark).limit(0)
        if not key_filter:
            estimated_rows = sieve.estimate_row_count(sum(part.size for part in parts))
            return read_in_splits(
                self.spark,
                estimated_rows,
                partial(self._open, [*map(self.folder_of, parts)]),
            )
        folders = [
            folder
            for part in parts
            for folder in key_filter.folders(self.folder_of(part), part.buckets)
        ]
        return key_filter.narrow(self._open(folders, self.spark))

    def folder_of(self, part: Part) -> str:
        return f"{self.location}/{part.name}"

    def free(self) -> list[str]:
        """Immediately delete superseded parts written by this run, and return those left by earlier runs."""
        active_folders = set(map(self.folder_of, self.parts))
        retention.delete_expired_paths(
            self.spark, self.location, active_folders, after_seconds=0
        )
        return [
            folder
            for folder in files.find(self.spark, self.location, "[0-9]*")
            if folder not in active_folders
        ]

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @cached_property
    def _commit(self) -> _Commit:
        return self._latest_commit()

    def _latest_commit(self) -> _Commit:
        commit_paths = files.find(self.spark, self.location, "commits/*.json")
        commit = (
            _Commit(*json.loads(files.read_text(self.spark, commit_paths[-1])))
            if commit_paths
            else _Commit()
        )
        return commit._replace(parts=[Part(*part) for part in commit.parts])

    def _open(self, folders: Sequence[str], spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(f"{self.schema}, {self._BOOKKEEPING}").option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*folders)

    def _stored(self, rows: DataFrame) -> DataFrame:
        return rows.select(self._columns)

    def _current(
        self, parts: Sequence[Part], key_filter: KeyFilter | None
    ) -> DataFrame:
        return self.scan(parts, key_filter)

    def _merged(self, parts: Sequence[Part]) -> DataFrame:
        return self.scan(parts)

    def _write(
        self,
        rows: DataFrame,
        label: str,
        notes: Mapping | None = None,
        replacing: bool = False,
        is_gathered: bool = False,
    ) -> None:
        self._commit = self._latest_commit()
        if self.has(label):
            return
        base_parts = [] if replacing else self._merge_latest()
        version = self.version + 1
        expected_size = (
            buckets.estimate_input_bytes(rows)
            if self.cluster_by and not base_parts
            else 0
        )
        part = self._write_part(
            rows.selectExpr("*", f"{version}L AS _version"),
            version,
            expected_size,
            is_gathered,
        )
        labels = [*self._commit.labels.items(), *([(label, version)] if label else [])][
            -_MAX_RETAINED_LABELS:
        ]
        self._publish(
            _Commit(
                version,
                [*base_parts, part],
                dict(labels),
                notes or (self.notes if base_parts else {}),
            )
        )

    def _merge_latest(self) -> Sequence[Part]:
        """Compact the longest eligible suffix whose first part is at most a quarter of its size; return all parts."""
        for start in range(len(self.parts) - self.MERGE_EVERY + 1):
            candidates = self.parts[start:]
            if min(4, self.MERGE_EVERY - 1) * candidates[0].size <= (
                size := sum(part.size for part in candidates)
            ):
                compacted_df = self._merged(candidates).hint("rebalance")
                return [
                    *self.parts[:start],
                    self._write_part(compacted_df, candidates[-1].version, size),
                ]
        return self.parts

    def _write_part(
        self,
        rows: DataFrame,
        version: int,
        expected_size: int,
        is_gathered: bool = False,
    ) -> Part:
        num_buckets = (
            buckets.choose_bucket_count(self.spark, expected_size)
            if self.cluster_by
            else 1
        )
        part = Part(f"{version:010d}-{uuid4().hex[:12]}", version, 0, num_buckets)
        buckets.write(
            rows, self.folder_of(part), self.cluster_by, num_buckets, is_gathered
        )
        retention.track_path(self.location, self.folder_of(part))
        return part._replace(size=files.size(self.spark, self.folder_of(part)))

    def _publish(self, commit: _Commit) -> None:
        folder = f"{self.location}/commits"
        retained_paths = [
            f"{folder}/{commit.version - offset:012d}.json"
            for offset in range(self.MERGE_EVERY)
        ]
        files.create_text_atomically(self.spark, retained_paths[0], json.dumps(commit))
        self._commit = commit
        retention.track_path(folder, retained_paths[0])
        retention.delete_expired_paths(
            self.spark, folder, retained_paths, after_seconds=0
        )
        retention.delete_expired_paths(
            self.spark, self.location, set(map(self.folder_of, commit.parts))
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Upserts write only their changes, and the last write wins."""

    _BOOKKEEPING = "_version bigint, _deleted boolean"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        cluster_by: str | None = None,
    ):
        super().__init__(spark, location, schema, cluster_by)
        self.key = list(key)

    def upsert(
        self,
        rows: DataFrame,
        label: str = "",
        delete: DataFrame | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``delete`` in one commit. Keys must be unique across both inputs."""
        changes = self._stored(rows)
        if delete is not None and self._latest_commit().parts:
            changes = changes.unionByName(
                delete.selectExpr(*self.key, "true AS _deleted"),
                allowMissingColumns=True,
            )
        self._write(
            changes, label, notes=notes, is_gathered=buckets.SHARD in rows.columns
        )

    def _stored(self, rows: DataFrame) -> DataFrame:
        return rows.select(self._columns).selectExpr("*", "false AS _deleted")

    def _current(
        self, parts: Sequence[Part], key_filter: KeyFilter | None
    ) -> DataFrame:
        if len(parts) <= 1:
            return self.scan(parts, key_filter)
        if key_filter:
            return self._latest(self.scan(parts, key_filter)).where("NOT _deleted")
        # The first part is by far the largest, and is not shuffled as long as the others are small.
        changes = self.scan(parts[1:])
        latest = changes if len(parts) == 2 else self._latest(changes)
        return without(self.scan(parts[:1]), changes, self.key).unionByName(
            latest.where("NOT _deleted")
        )

    def _merged(self, parts: Sequence[Part]) -> DataFrame:
        latest = self._latest(self.scan(parts))
        return latest.where("NOT _deleted") if parts[0] == self.parts[0] else latest

    def _latest(self, rows: DataFrame) -> DataFrame:
        return first_row_per_key(rows, self.key, "_version DESC")
