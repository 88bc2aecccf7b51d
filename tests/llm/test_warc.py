import gzip
import io
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.datasource import EqualTo, IsNotNull
from pyspark.sql.types import StructType

from cardsieve.llm import queries, statements
from cardsieve.llm.warc import pages, records
from cardsieve.llm.warc.records import CorruptArchiveError
from cardsieve.llm.warc.source import WarcReader, WarcWriter, read_warc, write_warc
from cardsieve.operators.relational import create_literal_df
from cardsieve.storage import scratch
from tests.comparing import assert_same_rows
from tests.llm.corpora import data_folder, stated, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
# Synthetic content blocks, including one that looks like a WARC record and one that is incompressible.
RANDOM_BYTES = random.Random(1).randbytes(300_000)
BLOCKS = [
    b"",
    b"\r\n\r\n",
    b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n",
    RANDOM_BYTES,
    b"x",
]
RECORDS = [
    records.serialize({"WARC-Type": record_type, "WARC-Target-URI": uri}, block)
    for record_type, uri, block in zip(
        ["warcinfo", "request", "response", "metadata", "response"],
        [
            None,
            "http://a.example/1",
            "http://a.example/é",
            "http://b.example/" + "x" * 5000,
            "https://b.example/2",
        ],
        BLOCKS,
    )
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "sized members": b"".join(records.gzip_member(record, 3) for record in RECORDS),
    "members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}


class CountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size=-1):
        self.bytes_read += len(data := super().read(size))
        return data


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [(), (0, 2, 4), (1, 3), range(5)])
def test_reads_any_subset_of_blocks(layout, wanted):
    indexed_records = enumerate(records.read_records(io.BytesIO(LAYOUTS[layout])))
    assert [n in wanted and record.read_block() for n, record in indexed_records] == [
        n in wanted and BLOCKS[n] for n in range(5)
    ]


@pytest.mark.parametrize("layout", ["plain", "sized members"])
def test_skipped_blocks_are_not_read_and_offsets_locate_records(layout):
    file = CountingFile(LAYOUTS[layout])
    for record in list(records.read_records(file)):
        assert (
            next(
                records.read_records(io.BytesIO(LAYOUTS[layout][record.offset :]))
            ).headers
            == record.headers
        )
    assert file.bytes_read < 30_000


def test_merges_repeated_headers_and_ignores_supplied_content_length():
    headers = {
        "WARC-Concurrent-To": "<urn:a>",
        "warc-concurrent-to": "<urn:b>",
        "content-length": "99",
    }
    (record,) = records.read_records(io.BytesIO(records.serialize(headers, b"abc")))
    assert record.headers == {
        "warc-concurrent-to": "<urn:a>, <urn:b>",
        "content-length": "3",
    }


def test_sized_members_are_valid_gzip():
    assert gzip.decompress(LAYOUTS["sized members"]) == LAYOUTS["plain"]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_corrupt_archive_raises(layout):
    # Deliberately corrupted: truncated mid-header, truncated mid-block, or followed by trailing garbage.
    for corrupted in (
        LAYOUTS[layout][:30],
        LAYOUTS[layout][:100_000],
        LAYOUTS[layout] + b"junk\r\n\r\n",
    ):
        with pytest.raises(CorruptArchiveError):
            list(records.read_records(io.BytesIO(corrupted)))


def read_blocks_by_range(content: bytes, range_size: int) -> list[list[bytes]]:
    readers = (
        records.read_records(io.BytesIO(content), start, start + range_size)
        for start in range(0, len(content), range_size)
    )
    return [[record.read_block() for record in reader] for reader in readers]


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("size", [1009, 65_536, 200_000])
def test_byte_ranges_yield_each_record_once_and_ignore_nested_records(level, size):
    def build_archive(blocks: list[bytes]) -> bytes:
        return b"".join(
            gzip.compress(records.serialize({}, block), level) for block in blocks
        )

    small_blocks = [
        RANDOM_BYTES[offset : offset + 5000] for offset in range(0, 150_000, 5000)
    ]
    blocks = [
        *small_blocks,
        build_archive(small_blocks),
        *BLOCKS,
        build_archive([build_archive(small_blocks[:2])]),
        *small_blocks,
        build_archive(small_blocks[:3]),
    ]
    blocks_by_range = read_blocks_by_range(build_archive(blocks), size)
    assert sum(blocks_by_range, []) == blocks and sum(map(bool, blocks_by_range)) > 2


def test_ranges_split_at_any_byte_and_first_range_reads_single_member_archive():
    content = b"".join(records.gzip_member(record, 3) for record in RECORDS[:3])
    assert all(
        sum(read_blocks_by_range(content, size), []) == BLOCKS[:3]
        for size in range(1, len(content) + 1)
    )
    assert read_blocks_by_range(LAYOUTS["one member"], 120_000) == [BLOCKS, [], []]


def test_corrupt_member_near_range_boundary_raises():
    members = [
        gzip.compress(records.serialize({}, RANDOM_BYTES[:50_000])) for _ in range(6)
    ]
    # Deliberately corrupt a member just after the start of the second range.
    members[4] = members[4][:1000] + b"junk" + members[4][1004:]
    with pytest.raises(CorruptArchiveError):
        read_blocks_by_range(b"".join(members), 3 * len(members[0]))


def test_large_gzip_file_is_split_across_partitions(spark, tmp_path):
    blocks = [
        RANDOM_BYTES[offset : offset + 3000]
        for offset in range(0, len(RANDOM_BYTES), 3000)
    ]
    write_warc(
        create_literal_df(spark, "payload binary", zip(blocks)).coalesce(1),
        str(tmp_path),
    )
    df = (
        spark.read.format("warc")
        .option("maxPartitionBytes", 80_000)
        .load(str(tmp_path))
    )
    rows = df.selectExpr("offset", "payload", "spark_partition_id() AS task").collect()
    assert [row.payload for row in sorted(rows)] == blocks and len(
        {row.task for row in rows}
    ) == 4


@pytest.fixture
def folder(tmp_path):
    for index, content in enumerate(LAYOUTS.values()):
        (tmp_path / f"{index}.warc{'.gz' * bool(index)}").write_bytes(content)
    (tmp_path / "notes.txt").write_text("no archive")
    return str(tmp_path)


def test_packs_files_into_partitions_and_decodes_only_matching_blocks(
    folder, monkeypatch
):
    schema = StructType().add("record_type", "string").add("payload", "binary")
    assert [
        len(partition.value)
        for partition in WarcReader(folder, schema, 700_000).partitions()
    ] == [2, 2]
    reader, decoded = WarcReader(folder, schema), []
    monkeypatch.setattr(
        "cardsieve.llm.warc.source._block_columns",
        lambda record: decoded.append(record) or {},
    )
    payload_filter = IsNotNull(("payload",))
    assert reader.pushFilters(
        [EqualTo(("record_type",), "response"), payload_filter]
    ) == [payload_filter]
    assert (
        sum(
            len(batch)
            for partition in reader.partitions()
            for batch in reader.read(partition)
        )
        == len(decoded)
        == 8
    )


def test_filter_pushdown_matches_spark_semantics(spark, folder, capsys):
    unfiltered_df = scratch.materialize(read_warc(spark, folder))
    assert unfiltered_df.count() == 20
    for condition in (
        "record_type = 'response' AND content_length > 1 AND length(payload) > 0",
        "record_type IN ('request', 'warcinfo') AND NOT target_uri <=> 'http://a.example/1'",
        "target_uri LIKE 'http:%' AND target_uri NOT LIKE '%1' AND target_uri LIKE '%a.ex%'",
        "target_uri NOT IN ('x', 'y') AND refers_to IS NULL",
    ):
        pushdown_df = read_warc(spark, folder, where=condition)
        assert sorted(pushdown_df.collect()) == sorted(
            unfiltered_df.where(condition).collect()
        )
    pushdown_df.explain("formatted")
    assert "IsNull(refers_to)" in capsys.readouterr().out.split("PushedFilters")[1]


def test_filters_on_same_dataframe_are_independent(spark, folder):
    archive_df = read_warc(spark, folder, ["record_type"])
    responses = archive_df.where("record_type = 'response'")
    requests = archive_df.where("record_type = 'request'")
    assert [
        df.count()
        for df in (responses, requests, responses.union(requests), archive_df)
    ] == [8, 4, 12, 20]


@pytest.mark.parametrize("level", [0, 3])
def test_write_read_round_trip_preserves_payloads(spark, tmp_path, level):
    df = create_literal_df(
        spark, "payload binary, `count` int", [(block, 1) for block in BLOCKS]
    ).coalesce(1)
    write_warc(df, str(tmp_path / "a b"), compressionLevel=level, maxFileBytes=1000)
    assert len(list((tmp_path / "a b").iterdir())) == 2
    reloaded_df = read_warc(spark.newSession(), str(tmp_path), ["payload"])
    assert sorted(row.payload for row in reloaded_df.collect()) == sorted(BLOCKS)


def test_only_committed_task_attempt_is_visible(tmp_path):
    writer = WarcWriter(str(tmp_path), 3, 1000)
    batch = pa.record_batch({"payload": [b"x"]})
    writer.write(iter([batch]))
    writer.commit([writer.write(iter([batch]))])
    assert [
        len(partition.value)
        for partition in WarcReader(str(tmp_path), StructType()).partitions()
    ] == [1]


def test_aborted_job_deletes_only_its_own_files(tmp_path):
    writer = WarcWriter(str(tmp_path), 3, 1000)
    batch = pa.record_batch({"payload": [b"x"]})
    writer.commit([writer.write(iter([batch]))])
    existing_files = set(tmp_path.iterdir())
    committed, uncommitted = (writer.write(iter([batch])) for _ in range(2))
    writer.commit([committed])
    writer.abort([committed, uncommitted, None])
    assert set(tmp_path.iterdir()) == existing_files


def test_query_matches_reference_sql_and_deduplicates_payloads(spark, tmp_path):
    bodies = [
        None,
        "",
        "s" * 999,
        "é" * 500,
        "\r\n\r\n" * 300,
        "big " * 500_000,
    ] * 3 + ["flood" * 400] * 100
    rows = [
        (-n, None if n % 2 else f"http://a.example/{n}", body)
        for n, body in enumerate(bodies, 1)
    ]
    pages_df = create_literal_df(spark, PAGE_SCHEMA, rows).union(
        spark.read.parquet(f"{data_folder()}/pages.parquet")
    )
    with_clashing_columns(pages_df).toPandas().drop(columns="tags").to_parquet(
        tmp_path / "pages.parquet"
    )
    for name in ("documents", "labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(
            Path(data_folder()) / f"{name}.parquet"
        )
    archived_df = queries.page_archive(spark, str(tmp_path), str(tmp_path / "archive"))
    assert_same_rows(archived_df, stated(statements.PAGE_ARCHIVE, str(tmp_path)))
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "archive").iterdir()
    )
    assert archive_bytes.count(b"flood") == 400
    expected_df = pages_df.selectExpr(
        "page_id", "coalesce(url, 'about:blank')", "coalesce(html, '')"
    )
    assert sorted(
        pages.restore_pages(spark, str(tmp_path / "archive")).collect()
    ) == sorted(expected_df.collect())


@pytest.mark.parametrize("ids", [[], [None, 1, 1, 2, 2]])
def test_handles_duplicate_rows_null_ids_and_header_injection(spark, tmp_path, ids):
    # Simulate a CRLF header injection attempt in the URL.
    rows = [
        (page_id, "http://a.example/\r\nWARC-Type: x", "h" * 1000) for page_id in ids
    ]
    pages.archive_pages(
        create_literal_df(spark, PAGE_SCHEMA, rows), str(tmp_path / "archive")
    )
    index_df = pages.index_pages(spark, str(tmp_path / "archive")).sort("page_id")
    expected = [
        (n, "revisit", 2, 1000) if n == 1 else (n, "response", None, 1000) for n in ids
    ]
    assert (
        index_df.select(
            "page_id", "record_type", "refers_to", "payload_bytes"
        ).collect()
        == expected
    )
    restored_df = pages.restore_pages(spark, str(tmp_path / "archive")).sort("page_id")
    assert restored_df.select("page_id", "html").collect() == [
        (n, "h" * 1000) for n in ids
    ]
