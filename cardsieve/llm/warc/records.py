"""Read and write WARC records, either uncompressed or as one gzip member per record.

The reader yields a record's headers first and reads its block lazily. Unread blocks are skipped with a seek in
uncompressed files and in gzip members that store their length in the conventional ``sl`` extra field, as the
members written here do. Other members are decompressed in chunks and discarded.

A gzip file can be split into byte ranges, each read from the first member that starts in it. A candidate member may
be a false match inside a nested archive. A stored deflate block holds at most 64 KiB, so a candidate is accepted
only if it is followed by records with valid checksums for more than 64 KiB, or up to the end of the file.
"""

import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from math import inf
from typing import BinaryIO

_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
# A gzip header with no timestamp and a single extra field, "sl": the member's compressed and uncompressed sizes.
_SIZED_HEADER = "<4s6xH2sHII"
_SIZED_HEADER_BYTES = struct.calcsize(_SIZED_HEADER)
_SIZED_HEADER_START = (_GZIP_MAGIC + b"\x04", 12, b"sl", 8)
_HEADER_READ_BYTES = 1 << 10
_BLOCK_READ_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 24
_MAX_UNCHANGED_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    pass


@dataclass(frozen=True)
class Record:
    """
    Attributes:
        offset: where the record, or the gzip member that holds it, starts in the file.
        headers: by lower-case name. The values of a repeated one, like WARC-Concurrent-To, are joined by commas.
        read_block: gives the content block. It works once, and only until the next record is fetched.
    """

    offset: int
    headers: dict[str, str]
    read_block: Callable[[], bytes]


def serialize(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, recomputing Content-Length, omitting null headers and percent-encoding header newlines."""
    input_headers = {
        name: value
        for name, value in headers.items()
        if name.lower() != "content-length"
    }
    lines = [
        f"{name}: {value}" for name, value in input_headers.items() if value is not None
    ]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    return (
        "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
        + _RECORD_TERMINATOR
        + block
        + _RECORD_TERMINATOR
    )


def gzip_member(record: bytes, level: int) -> bytes:
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        struct.pack(
            _SIZED_HEADER,
            *_SIZED_HEADER_START,
            _SIZED_HEADER_BYTES + len(compressed),
            len(record),
        )
        + compressed
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head, including the blank line, and its raw body."""
    header_ends = [
        block.find(separator) + len(separator)
        for separator in (_RECORD_TERMINATOR, b"\n\n")
        if separator in block
    ]
    body_start = min(header_ends, default=len(block))
    return block[:body_start], block[body_start:]


def read_records(file: BinaryIO, start: int = 0, end: float = inf) -> Iterator[Record]:
    """Yield records in order from a seekable file, or from a byte range of a gzip file.

    Each range is read up to the first member of the next, so adjacent ranges yield every record exactly once. A
    corrupt or truncated file raises ``CorruptArchiveError`` in one of its ranges.
    """
    first_offset = _find_member(file, start, end) if start else 0
    if first_offset < end:
        yield from _read_records_between(
            file, first_offset, _find_member(file, end, inf)
        )


def _find_member(file: BinaryIO, start: float, end: float) -> float:
    """Return the offset of the first gzip member in a byte range, or infinity if there is none."""
    while start < end and (
        chunk := _read_at(
            file, start, min(_BLOCK_READ_BYTES, end - start) + len(_GZIP_MAGIC) - 1
        )
    ):
        for match in re.finditer(_GZIP_MAGIC, chunk):
            if _is_member(file, start + match.start()):
                return start + match.start()
        start += _BLOCK_READ_BYTES
    return inf


def _is_member(file: BinaryIO, offset: int) -> bool:
    try:
        for record in _read_records_between(file, offset, inf):
            if record.offset > offset + _MAX_UNCHANGED_BYTES:
                break
            record.read_block()
    except CorruptArchiveError:
        return False
    return True


def _read_records_between(file: BinaryIO, offset: int, stop: float) -> Iterator[Record]:
    while offset < stop and (prefix := _read_at(file, offset, _SIZED_HEADER_BYTES)):
        reader = (
            _GzipMemberReader(file, offset, prefix)
            if prefix.startswith(_GZIP_MAGIC)
            else _PlainRecordReader(file, offset)
        )
        while head := reader.read_head():
            headers = _parse_headers(head)
            reader.unread_block = int(headers["content-length"])
            yield Record(reader.record_offset(len(head)), headers, reader.read_block)
            reader.skip_block()
        offset = reader.position
    if offset > stop:
        raise CorruptArchiveError(
            f"a record reaches over the gzip member at byte {stop}"
        )


def _read_at(file: BinaryIO, position: int, size: int) -> bytes:
    file.seek(position)
    return file.read(size)


def _parse_headers(head: bytes) -> dict[str, str]:
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    headers = {}
    for name, _, value in (line.partition(":") for line in lines if line):
        name, value = name.lower(), value.strip(" \t")
        headers[name] = (
            f"{headers[name]}, {value}" if headers.get(name, value) != value else value
        )
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError(f"not a WARC record: {head[:80]!r}")
    return headers


class _PlainRecordReader:
    """Reader for consecutive records in an uncompressed file."""

    def __init__(self, file: BinaryIO, position: int):
        self.position = position
        self.unread_block = 0
        self._file = file
        self._held = b""

    def record_offset(self, head_bytes: int) -> int:
        return self.position - len(self._held) - head_bytes

    def read_head(self) -> bytes:
        """Return the next record's raw headers, or empty bytes at the end of the stream."""
        while (
            header_end := (buffer := self._held.lstrip(b"\r\n")).find(
                _RECORD_TERMINATOR
            )
        ) < 0:
            chunk = self._fetch(max(_HEADER_READ_BYTES, len(buffer)))
            if buffer and not chunk or len(buffer) > _MAX_HEADER_BYTES:
                raise CorruptArchiveError("a record's headers do not end")
            if not chunk:
                return b""
            self._held = buffer + chunk
        self._held = buffer[header_end + len(_RECORD_TERMINATOR) :]
        return buffer[: header_end + len(_RECORD_TERMINATOR)]

    def read_block(self) -> bytes:
        return b"".join(self._block_pieces())

    def skip_block(self) -> None:
        # Still read the block's last byte to detect a truncated file.
        if (skip_bytes := self.unread_block - len(self._held) - 1) > 0:
            self.position, self._held, self.unread_block = (
                self.position + skip_bytes,
                b"",
                1,
            )
        self.read_block()

    def _block_pieces(self) -> Iterator[bytes]:
        while self.unread_block:
            buffer = self._held or self._fetch(
                min(self.unread_block, _BLOCK_READ_BYTES)
            )
            if not buffer:
                raise CorruptArchiveError("a record is cut off")
            chunk, self._held = buffer[: self.unread_block], buffer[self.unread_block :]
            self.unread_block -= len(chunk)
            yield chunk

    def _fetch(self, size: int) -> bytes:
        chunk = _read_at(self._file, self.position, size)
        self.position += len(chunk)
        return chunk


class _GzipMemberReader(_PlainRecordReader):
    """Reader for the records in a single gzip member, decompressing on demand."""

    def __init__(self, file: BinaryIO, position: int, start: bytes):
        super().__init__(file, position)
        self._offset = position
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._inflated = 0
        self._has_ended = False
        fields = (
            struct.unpack(_SIZED_HEADER, start)
            if len(start) == _SIZED_HEADER_BYTES
            else ()
        )
        self._packed_size, self._size = (
            fields[4:] if fields[:4] == _SIZED_HEADER_START else (0, 0)
        )

    def record_offset(self, head_bytes: int) -> int:
        return self._offset

    def skip_block(self) -> None:
        record_end = (
            self._inflated
            - len(self._held)
            + self.unread_block
            + len(_RECORD_TERMINATOR)
        )
        member_end = self._offset + self._packed_size
        has_valid_size = (
            record_end == self._size and self._packed_size > _SIZED_HEADER_BYTES
        )
        if (
            self.unread_block
            and has_valid_size
            and _read_at(self._file, member_end - 1, 1)
        ):
            self.position, self._held, self._has_ended = member_end, b"", True
        else:
            for _ in self._block_pieces():
                pass

    def _fetch(self, size: int) -> bytes:
        decompressed = b""
        while not decompressed and not self._has_ended:
            compressed = self._inflater.unconsumed_tail or super()._fetch(
                size + _SIZED_HEADER_BYTES
            )
            try:
                decompressed = self._inflater.decompress(compressed, size)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"a gzip member is damaged: {error}"
                ) from error
            if self._inflater.eof:
                self.position, self._has_ended = (
                    self.position - len(self._inflater.unused_data),
                    True,
                )
            elif not compressed and not decompressed:
                raise CorruptArchiveError("a gzip member is cut off")
        self._inflated += len(decompressed)
        return decompressed
