"""Spark data source for reading and writing WARC files.

Large gzip files are split into byte ranges, and ranges and small files are bin-packed into partitions by size. Filters
on the record type and other header columns are pushed down and evaluated as soon as a record's headers are parsed.
A block is decoded only if its record matches and the read schema includes ``http_head`` or ``payload``.
Locations are opened with ``pyarrow.fs``.
"""

import io
import operator
import posixpath
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise
from threading import Lock
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.llm.warc import records
from cardsieve.llm.warc.records import CorruptArchiveError, Record

# Maps column names to WARC header names.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
}
_BLOCK_COLUMNS = ("http_head", "payload")
COLUMNS = {
    "file": "string",
    "offset": "bigint",
    **dict.fromkeys(_HEADERS, "string"),
    "content_length": "bigint",
    "other_headers": "map<string, string>",
    **dict.fromkeys(_BLOCK_COLUMNS, "binary"),
}
_FILTERABLE_COLUMNS = {"file", "offset", "content_length", *_HEADERS}
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_FILE_BYTES = 128 << 20
_MIN_RANGE_BYTES = 16 << 20
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10

_registration_lock = Lock()


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` and enable filter pushdown for Python data sources in the session.

    Spark 4.1 caches one set of pushed filters per ``load`` of a Python source and applies it to every query on
    that DataFrame. Call ``load`` again for each filter, or use ``read_warc``, whose result is safe to reuse.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves Python sources through the thread's active session and rejects concurrent registrations.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)
    with _registration_lock:
        spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    location: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
) -> DataFrame:
    """Read one row per record from a ``.warc`` or ``.warc.gz`` file, or from a possibly empty directory of them.

    Missing headers are null. Headers without a dedicated column go in ``other_headers``, keyed by lowercase name.
    HTTP messages are split into ``http_head`` and ``payload``; for other records, ``payload`` is the whole block.
    Corrupt files raise an error.

    Args:
        columns: Subset of ``COLUMNS`` to read. Spark does not push column pruning down to Python sources.
        where: Filter on those columns. Header predicates are pushed down to the scan.
    """
    register(spark)
    reader = spark.read.format("warc").schema(
        ", ".join(f"`{name}` {COLUMNS[name]}" for name in columns)
    )
    records_df = (
        reader.option("minPartitions", spark.sparkContext.defaultParallelism)
        .load(location)
        .where(where)
    )
    # The generator blocks further pushdown, so every query on the result pushes the same filters; see ``register``.
    return records_df.selectExpr("inline(array(struct(*)))")


def write_warc(rows: DataFrame, location: str, **options: object) -> None:
    """Append one record per row to an archive directory. Accepts any subset of ``COLUMNS`` and ignores other columns.

    Null blocks are written as empty. The required type, ID and date default to ``resource``, a random UUID and the
    current time.

    Args:
        options: ``compressionLevel`` (0 writes uncompressed files) and ``maxFileBytes``.
    """
    register(rows.sparkSession)
    records_df = rows.select([name for name in COLUMNS if name in rows.columns])
    records_df.write.format("warc").options(**options).mode("append").save(location)


class WarcDataSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"`{name}` {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        partition_options = int(
            self.options.get("maxPartitionBytes", _FILE_BYTES)
        ), int(self.options.get("minPartitions", 1))
        return WarcReader(self.options["path"], schema, *partition_options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or name a new folder"
            )
        level = int(self.options.get("compressionLevel", 3))
        max_bytes = int(self.options.get("maxFileBytes", _FILE_BYTES))
        return WarcWriter(self.options["path"], level, max_bytes)


@dataclass(frozen=True)
class _FileRange:
    path: str
    start: int
    end: int

    @property
    def size(self) -> int:
        return self.end - self.start


class WarcReader(api.DataSourceReader):
    def __init__(
        self,
        location: str,
        schema: StructType,
        max_bytes: int = _FILE_BYTES,
        min_partitions: int = 1,
    ):
        self._location = location
        self._schema = schema
        self._max_bytes = max_bytes
        self._min_partitions = min_partitions
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self._filters = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[api.InputPartition]:
        """Bin-pack file ranges, largest first, into partitions of roughly equal size."""
        filesystem, path = _open_location(self._location)
        path_info = filesystem.get_file_info(path)
        archives = (
            [path_info]
            if path_info.is_file
            else filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        )
        archives = [
            info
            for info in archives
            if info is path_info or info.is_file and _is_archive(info.base_name)
        ]
        target_bytes = min(
            self._max_bytes, sum(info.size for info in archives) // self._min_partitions
        )
        range_bytes = min(self._max_bytes, max(target_bytes, _MIN_RANGE_BYTES))
        ranges = [
            file_range
            for info in archives
            for file_range in _split_file(info, range_bytes)
        ]
        range_groups, group_bytes = [[]], 0
        for file_range in sorted(
            ranges, key=lambda file_range: (-file_range.size, file_range.path)
        ):
            if range_groups[-1] and group_bytes + file_range.size > target_bytes:
                range_groups.append([])
                group_bytes = 0
            range_groups[-1].append(file_range)
            group_bytes += file_range.size
        return [api.InputPartition(group) for group in range_groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in self._rows(partition.value):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, ranges: Sequence[_FileRange]) -> Iterator[dict]:
        filesystem, _ = _open_location(self._location)
        needs_block = any(name in _BLOCK_COLUMNS for name in self._schema.names)
        for file_range in ranges:
            with io.BufferedReader(
                filesystem.open_input_file(file_range.path), 1 << 16
            ) as file:
                try:
                    for record in records.read_records(
                        file, file_range.start, file_range.end
                    ):
                        row = _header_columns(file_range.path, record)
                        if all(
                            _evaluate_filter(predicate, row)
                            for predicate in self._filters
                        ):
                            yield row | _block_columns(record) if needs_block else row
                except CorruptArchiveError as error:
                    raise CorruptArchiveError(f"{file_range.path}: {error}") from error


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writer that stages output in uniquely named hidden files and commits one attempt per task by renaming them.

    This prevents duplicate records after a task retry, an executor loss or a rerun of an aborted job.
    """

    def __init__(self, location: str, level: int, max_bytes: int):
        self._location = location
        self._level = level
        self._max_bytes = max_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, directory = _open_location(self._location)
        filesystem.create_dir(directory)
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        encoded_records = (
            self._encode(row) for chunk in chunks for row in chunk.to_pylist()
        )
        file_names = []
        record = next(encoded_records, None)
        while record:
            file_names.append(f"{uuid4().hex}.warc{'.gz' if self._level else ''}")
            with filesystem.open_output_stream(
                _staging_path(directory, file_names[-1]), None, 1 << 20
            ) as file:
                while record and file.tell() < self._max_bytes:
                    file.write(record)
                    record = next(encoded_records, None)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, directory = _open_location(self._location)
        filesystem.create_dir(directory)
        for message in messages:
            for name in message.names:
                filesystem.move(
                    _staging_path(directory, name), posixpath.join(directory, name)
                )

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        """Delete the files written by this job's completed tasks, including any published by a partial commit."""
        filesystem, directory = _open_location(self._location)
        file_names = [
            name for message in filter(None, messages) for name in message.names
        ]
        paths = [
            path
            for name in file_names
            for path in (
                _staging_path(directory, name),
                posixpath.join(directory, name),
            )
        ]
        for info in filesystem.get_file_info(paths):
            if info.is_file:
                filesystem.delete_file(info.path)

    def _encode(self, row: dict) -> bytes:
        headers = {name: row.get(column) for column, name in _HEADERS.items()}
        headers["WARC-Type"] = row.get("record_type") or "resource"
        headers["WARC-Record-ID"] = row.get("record_id") or f"<{uuid4().urn}>"
        headers["WARC-Date"] = (
            row.get("date") or f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        headers.update(row.get("other_headers") or ())
        record = records.serialize(
            headers, b"".join(row.get(column) or b"" for column in _BLOCK_COLUMNS)
        )
        return records.gzip_member(record, self._level) if self._level else record


def _open_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to a filesystem and path. Also accepts Hadoop-style URIs, whose local paths are unescaped."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), posixpath.abspath(
            location.removeprefix("file:").removeprefix("//")
        )
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _staging_path(directory: str, name: str) -> str:
    return posixpath.join(directory, f".{name}.open")


def _is_archive(name: str) -> bool:
    return name.endswith((".warc", ".warc.gz")) and not name.startswith((".", "_"))


def _split_file(file: fs.FileInfo, range_bytes: int) -> list[_FileRange]:
    """Split a gzip file into equal ranges of roughly ``range_bytes``.

    Uncompressed files are not splittable: their records are indistinguishable from records embedded in a payload.
    """
    num_ranges = max(round(file.size / range_bytes), 1) if file.extension == "gz" else 1
    return [
        _FileRange(file.path, *bounds)
        for bounds in pairwise(
            file.size * i // num_ranges for i in range(num_ranges + 1)
        )
    ]


def _header_columns(path: str, record: Record) -> dict:
    other_headers = dict(record.headers)
    row = {
        column: other_headers.pop(name.lower(), None)
        for column, name in _HEADERS.items()
    }
    length = int(other_headers.pop("content-length"))
    return row | {
        "file": path,
        "offset": record.offset,
        "content_length": length,
        "other_headers": other_headers,
    }


def _block_columns(record: Record) -> dict:
    block = record.read_block()
    is_http = (
        record.headers.get("content-type", "").lower().startswith("application/http")
    )
    return dict(
        zip(_BLOCK_COLUMNS, records.split_http(block) if is_http else (None, block))
    )


def _is_header_filter(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_header_filter(predicate.child)
    is_supported = isinstance(
        predicate, (*_COMPARISONS, api.In, api.EqualNullSafe, api.IsNull, api.IsNotNull)
    )
    return (
        is_supported
        and len(predicate.attribute) == 1
        and predicate.attribute[0] in _FILTERABLE_COLUMNS
    )


def _evaluate_filter(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter against a row using SQL three-valued logic."""
    if isinstance(predicate, api.Not):
        result = _evaluate_filter(predicate.child, row)
        return None if result is None else not result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, api.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)
