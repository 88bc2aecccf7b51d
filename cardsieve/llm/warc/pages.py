"""Archive web pages to WARC with payload deduplication, and restore them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions import exprs
from cardsieve.llm import corpus
from cardsieve.llm.warc.source import read_warc, write_warc
from cardsieve.operators.relational import attach
from cardsieve.storage import scratch

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_IS_RESPONSE = "record_type = 'response'"
_IS_REVISIT = "record_type = 'revisit'"
_PAGE_ID = "try_cast(other_headers['page-id'] AS bigint)"


def archive_pages(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 1000,
    date: str | None = None,
    **options: object,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row, with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by SHA-256: the page with the largest id is written as a
    ``response`` and the others as ``revisit`` records with no payload. Null HTML is treated as empty, and a null URL is
    written as ``about:blank``. Duplicate rows each get a record of the same type. Rows with a null id are always
    written as responses.

    Args:
        date: the capture timestamp, as ``yyyy-MM-ddTHH:mm:ssZ``. Defaults to the current time.
        options: passed through to ``write_warc``.
    """
    hashed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS body",
    ).selectExpr("*", "unhex(sha2(body, 256)) AS content")
    groups = hashed_pages.where(f"length(body) >= {min_revisit_bytes}").groupBy(
        "content"
    )
    duplicates = (
        groups.agg(*exprs("max(page_id) AS original", "count(*) AS pages"))
        .where("pages > 1")
        .drop("pages")
    )
    joined = corpus.join_with_adaptive_broadcast(
        hashed_pages, duplicates, "content", "left"
    )

    is_revisit = "page_id < original"
    http_head = (
        r"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    columns = exprs(
        f"if({is_revisit}, 'revisit', 'response') AS record_type",
        f"{_record_id('page_id')} AS record_id",
        "coalesce(url, 'about:blank') AS target_uri",
        "'application/http; msgtype=response' AS content_type",
        "'sha1:' || sha1(body) AS payload_digest",
        f"if({is_revisit}, {_record_id('original')}, NULL) AS refers_to",
        f"if({is_revisit}, '{_REVISIT_PROFILE}', NULL) AS profile",
        "map('Page-ID', string(page_id)) AS other_headers",
        rf"binary('{http_head}' || length(body) || '\r\n\r\n') AS http_head",
        f"if({is_revisit}, NULL, body) AS payload",
    )
    write_warc(
        joined.select(*columns, F.lit(date).cast("string").alias("date")),
        location,
        **options,
    )


def index_pages(spark: SparkSession, location: str) -> DataFrame:
    """Build an index of an archive, with each page's payload metadata and storage location.

    Sizes and digests are computed from the stored payloads. For revisits, only the headers are read and these values
    come from the referenced response. They are null if that response is missing from the archive.

    Returns:
        For each record, ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``record_type``, ``refers_to``
        (the response's ``page_id``, for revisits), ``url``, and the ``file`` and ``offset`` of the payload's record.
    """
    common_columns = ("record_type", "target_uri", "other_headers")
    responses = read_warc(
        spark,
        location,
        [*common_columns, "record_id", "file", "offset", "payload"],
        _IS_RESPONSE,
    )
    responses = scratch.materialize(
        responses.selectExpr(
            "record_id",
            "record_type",
            "target_uri",
            f"struct({_PAGE_ID} AS page_id, length(payload) AS size, sha1(payload) AS digest, file, offset) AS stored",
        )
    )
    revisits = read_warc(spark, location, [*common_columns, "refers_to"], _IS_REVISIT)
    originals = responses.groupBy(*exprs("record_id AS refers_to")).agg(
        *exprs("min(stored) AS stored")
    )

    def select_index_columns(
        records: DataFrame, page_id: str, refers_to: str
    ) -> DataFrame:
        return records.selectExpr(
            f"{page_id} AS page_id",
            "bigint(stored.size) AS payload_bytes",
            "stored.digest AS payload_digest",
            "record_type",
            f"bigint({refers_to}) AS refers_to",
            "target_uri AS url",
            "stored.file",
            "stored.offset",
        )

    resolved = select_index_columns(
        attach(revisits, originals, "refers_to"), _PAGE_ID, "stored.page_id"
    )
    return select_index_columns(responses, "stored.page_id", "NULL").union(resolved)


def restore_pages(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``page_id``, ``url`` and ``html`` of every record in an archive written by ``archive_pages``.

    Revisits get the HTML of the referenced response, or null if it is missing. Only revisited payloads are shuffled.
    """
    common_columns = ("record_type", "target_uri", "other_headers")
    responses = read_warc(
        spark, location, [*common_columns, "record_id", "payload"], _IS_RESPONSE
    )
    revisits = scratch.materialize(
        read_warc(spark, location, [*common_columns, "refers_to"], _IS_REVISIT)
    )
    payloads = responses.selectExpr("record_id AS refers_to", "payload")
    revisited = corpus.join_with_adaptive_broadcast(
        payloads, revisits.select("refers_to").distinct(), "refers_to", "left_semi"
    )
    resolved = attach(
        revisits,
        revisited.groupBy("refers_to").agg(*exprs("min(payload) AS payload")),
        "refers_to",
    )
    page_columns = (
        f"{_PAGE_ID} AS page_id",
        "target_uri AS url",
        "string(payload) AS html",
    )
    return responses.selectExpr(*page_columns).union(resolved.selectExpr(*page_columns))


def _record_id(page_id: str) -> str:
    """Return a SQL expression for a deterministic UUID derived from a page's id and content hash.

    This lets a revisit reference its response without a lookup.
    """
    digest = f"md5(concat(content, binary(coalesce(string({page_id}), ''))))"
    return rf"regexp_replace({digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '<urn:uuid:$1-$2-3$3-8$4-$5>')"
