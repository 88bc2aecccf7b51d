"""Readers and parsers for the issuer's three CSV feeds.

Fields are comma-delimited and may be enclosed in double quotes, inside which commas are literal and a quote is
escaped by doubling it. Spark's CSV parser handles any other quoting leniently, which shifts values into the wrong
columns, so files are read as raw lines and badly quoted lines are quarantined instead. Lines end with LF or CRLF;
any other carriage return is treated as data.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from cardsieve import schemas
from cardsieve.functions import exprs, once
from cardsieve.functions.numbers import parse_decimal, parse_integer
from cardsieve.functions.times import utc_date
from cardsieve.storage import files

# Possessive quantifiers keep matching linear and avoid stack overflows on lines of any length.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_IS_BLANK = r"line_text RLIKE r'^ *+\z'"
_IS_WELL_QUOTED = rf"line_text RLIKE r'^{_FIELD}(?:,{_FIELD})*+\z'"
_IS_WELL_FORMED = f"NOT {_IS_BLANK} AND {_IS_WELL_QUOTED}"
_SPLIT_FIELDS = f"regexp_extract_all(line_text || ',', r'({_FIELD}),', 1)"
_WITHOUT_LINE_END = (
    r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS line_text"
)

# Aggregate expression that computes an order-independent fingerprint of a set of lines.
DIGEST = "concat_ws('_', count(*), abs(sum(CAST(xxhash64(delivered_on, file_name, line_text) AS DECIMAL(28)))))"

# Lines per physical file when restoring archived deliveries.
_LINES_PER_CHUNK = 250_000


@dataclass(frozen=True)
class Feed:
    name: str
    archive: str
    schema: str
    has_header: bool = False

    @property
    def columns(self) -> list[str]:
        return schemas.names(self.schema)

    @property
    def is_header(self) -> str:
        """SQL predicate matching archived header lines. A header repeated later in the file is treated as data."""
        return "line_no = 1" if self.has_header else "false"


TRANSACTIONS = Feed(
    "transactions", "transaction_dump_lines", schemas.TRANSACTION, has_header=True
)
MEMBERS = Feed("members", "member_dump_lines", schemas.MEMBER)
SCORES = Feed("scores", "score_dump_lines", schemas.SCORE)
FEEDS = (TRANSACTIONS, MEMBERS, SCORES)

# Returns a feed's lines, excluding headers, with their ``file_name`` and ``delivered_on``.
FeedLines = Callable[[Feed], DataFrame]


def _typed_field_exprs(feed: Feed) -> list[str]:
    """Build typed column expressions from the ``_fields`` array. Empty, missing and unparseable values become null."""
    column_exprs = []
    for index, (name, sql_type) in enumerate(schemas.fields(feed.schema).items()):
        raw = f"get(_fields, {index})"
        unquoted = f"""replace(substr({raw}, 2, length({raw}) - 2), '""', '"')"""
        value = f"""CASE WHEN {raw} IN ('', '""') THEN NULL WHEN {raw} LIKE '"%' THEN {unquoted} ELSE {raw} END"""
        if sql_type == "double":
            value = parse_decimal(value)
        elif sql_type != "string":
            value = parse_integer(value, sql_type, padded=True)
        column_exprs.append(f"{value} AS {name}")
    return column_exprs


def parse(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Drop blank and badly quoted lines, and add the feed's typed columns to the rest."""
    split_df = lines_df.where(_IS_WELL_FORMED).selectExpr(
        "*", f"{once(_SPLIT_FIELDS)} AS _fields"
    )
    return split_df.selectExpr(*lines_df.columns, *_typed_field_exprs(feed))


def require_valid_quoting(lines_df: DataFrame) -> DataFrame:
    """Fail the query on a badly quoted line. Intended for readers without a quarantine table."""
    return lines_df.where(
        f"if({_IS_WELL_QUOTED}, true, raise_error('badly quoted line in ' || file_name))"
    )


def view_text(lines_table: str, feed: Feed) -> str:
    """Return the SQL for a view that applies the ``parse`` logic to a catalog table of raw lines."""
    split_query = f"SELECT {_SPLIT_FIELDS} AS _fields FROM (SELECT {_WITHOUT_LINE_END} FROM {lines_table}) WHERE {_IS_WELL_FORMED}"
    return f"SELECT {', '.join(_typed_field_exprs(feed))} FROM ({split_query})"


def build_quarantine_rows(
    lines_df: DataFrame, rejected_df: DataFrame | None = None
) -> DataFrame:
    """Build quarantine rows from badly quoted lines and from parsed lines rejected with a ``reason``."""
    columns = ["file_name", "delivered_on", "line_text", "reason"]
    badly_quoted_df = lines_df.where(f"NOT {_IS_WELL_QUOTED}").selectExpr(
        *columns[:-1], "'badly_quoted' AS reason"
    )
    return (
        badly_quoted_df
        if rejected_df is None
        else badly_quoted_df.union(rejected_df.select(columns))
    )


def count_lines_by_category(archived_lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Count each file's lines by category, assigning each line to the first of six categories that it matches."""
    category_conditions = {
        "header_lines": feed.is_header,
        "blank_lines": _IS_BLANK,
        "badly_quoted": f"NOT {_IS_WELL_QUOTED}",
        "too_few_fields": f"fields < {len(feed.columns)}",
        "too_many_fields": f"fields > {len(feed.columns)}",
        "well_formed": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in category_conditions.items()
    )
    return (
        archived_lines_df.selectExpr("*", f"size({_SPLIT_FIELDS}) AS fields")
        .selectExpr(
            f"'{feed.name}' AS feed", "file_name", f"CASE {when_clauses} END AS kind"
        )
        .groupBy("feed", "file_name")
        .agg(
            *exprs(
                "count(*) AS total_lines",
                *(
                    f"count_if(kind = '{name}') AS {name}"
                    for name in category_conditions
                ),
            )
        )
    )


def _partition_value_expr(name: str) -> str:
    """Build an expression that extracts the value of a ``name=value`` partition directory from the file path.

    The value is decoded twice because it is escaped first as a directory name, then as a URI.
    """
    value = f"nullif(regexp_extract(path, '.*/{name}=([^/]*)/', 1), '')"
    for _ in range(2):
        value = f"try_url_decode(replace({value}, '+', '%2B'))"
    return value


def read_lines(
    reader: DataFrameReader | DataStreamReader, landing_dir: str, feed: Feed
) -> DataFrame:
    """Read the lines of all files under a landing directory, excluding headers, as a batch or streaming DataFrame.

    ``delivered_on`` comes from the ``delivered_on=<date>`` partition, falling back to the file's modification date.
    """
    lines_df = (
        reader.schema("line string")
        .text(landing_dir, lineSep="\n", recursiveFileLookup=True)
        .selectExpr(
            "line",
            "_metadata.file_path AS path",
            "_metadata.file_block_start = 0 AS in_first_split",
            f"{utc_date('_metadata.file_modification_time')} AS written_on",
        )
    )
    if feed.has_header:
        lines_df = lines_df.mapInArrow(_drop_headers, lines_df.schema)
    basename_expr = (
        "try_url_decode(replace(substring_index(path, '/', -1), '+', '%2B'))"
    )
    return lines_df.selectExpr(
        f"coalesce({_partition_value_expr('file_name')}, {basename_expr}) AS file_name",
        f"coalesce(try_cast({_partition_value_expr('delivered_on')} AS DATE), written_on) AS delivered_on",
        _WITHOUT_LINE_END,
    )


def _drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each file's first split, without a shuffle.

    Spark's text reader does not provide line numbers. Its CSV reader can skip a header, but also drops lines that
    contain only tabs or other control characters.
    """
    prev_path = pa.array([""])
    for batch in filter(len, batches):
        first_split_paths = pc.if_else(
            batch["in_first_split"], batch["path"].cast(pa.string()), ""
        )
        is_header = pc.and_(
            batch["in_first_split"],
            pc.not_equal(
                first_split_paths, pa.concat_arrays([prev_path, first_split_paths[:-1]])
            ),
        )
        yield batch.filter(pc.invert(is_header))
        prev_path = first_split_paths[-1:]


def restore_files(archived_lines_df: DataFrame, landing_dir: str, feed: Feed) -> None:
    """Write archived lines as CSV files for ``read_lines``. Large files are split into chunks written in parallel."""
    partition_cols = ["delivered_on", "file_name", "piece"]
    lines_df = archived_lines_df.selectExpr(
        "*", f"line_no DIV {_LINES_PER_CHUNK} AS piece"
    )
    # Start every chunk with a header or blank line, since readers strip a byte order mark at the start of a file.
    headers_df = lines_df.selectExpr(
        *partition_cols, f"'{','.join(feed.columns) * feed.has_header}' AS line_text"
    ).distinct()
    lines_df = lines_df.where(f"NOT {feed.is_header}").unionByName(
        headers_df, allowMissingColumns=True
    )
    sorted_df = lines_df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "line_no"
    )
    files.create_writer(sorted_df.select(*partition_cols, "line_text")).partitionBy(
        *partition_cols
    ).text(landing_dir, lineSep="\r\n")
