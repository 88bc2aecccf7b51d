"""The transaction ledger: one current row per transaction across all sources."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.functions.times import start_of_day
from cardsieve.operators import sieve
from cardsieve.operators.relational import without
from cardsieve.operators.transactions import DETAIL_COLUMNS, DEDUP_ORDER
from cardsieve.schemas import TRANSACTION_KEY
from cardsieve.storage import buckets, scratch
from cardsieve.storage.buckets import KeyFilter
from cardsieve.storage.tables import KeyedTable, Part, Table

_ROW_SCHEMA = f"{schemas.LEDGER}, delivered_on date, seq bigint"
_COLUMNS = ", ".join(schemas.names(_ROW_SCHEMA))
_JOIN_CONDITION = " AND ".join(
    f"base.{column} = changes.{column}" for column in TRANSACTION_KEY
)
# Deliveries (latest date first), then history loads (latest first), then verdicts (earliest first).
_PRECEDENCE = f"""delivered_on DESC NULLS LAST,
    CASE WHEN seq IS NOT NULL THEN _version WHEN delivered_on IS NULL THEN -_version END, seq, {DEDUP_ORDER}"""
_SELECT_BASE = f"SELECT {_COLUMNS} FROM {{base}}"
# Only used to size a Bloom filter: more conflicts than estimated just means more rows are compared exactly.
_VERDICTS_PER_CONFLICT_CANDIDATE = 10

SOURCE = "CASE WHEN delivered_on IS NOT NULL THEN 'delivery' WHEN seq IS NOT NULL THEN 'stream' ELSE 'history' END"
# ``SOURCE`` as predicates that can be pushed down to the Parquet scan.
_SOURCE_PREDICATES = {
    "stream": "delivered_on IS NULL AND seq IS NOT NULL",
    "history": "delivered_on IS NULL AND seq IS NULL",
    "delivery": "delivered_on IS NOT NULL",
}

_TableParts = list[tuple[Table, Sequence[Part]]]


class Ledger:
    """A merge-on-read ledger in which each of the three writers has its own table, bucketed by card.

    The latest delivery of a transaction overrides the loaded history, and both override a verdict from the
    stream. Precedence is resolved at read time, so write cost is independent of ledger size, and the load,
    ingest and screening jobs can run concurrently. Old rows can be moved to an archive.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.history = KeyedTable(
            spark, f"{location}/history", schemas.LEDGER, TRANSACTION_KEY, "card_id"
        )
        self.deliveries = Table(
            spark,
            f"{location}/deliveries",
            f"{schemas.LEDGER}, delivered_on date",
            "card_id",
        )
        self.screened = Table(
            spark, f"{location}/screened", f"{schemas.LEDGER}, seq bigint", "card_id"
        )
        self.archive = KeyedTable(
            spark, f"{location}/archive", _ROW_SCHEMA, TRANSACTION_KEY, "card_id"
        )
        # Live tables keyed by ``SOURCE``, from lowest to highest precedence.
        self._sections = {
            "stream": self.screened,
            "history": self.history,
            "delivery": self.deliveries,
        }

    @property
    def is_loaded(self) -> bool:
        return self.history.version > 0

    @property
    def versions(self) -> dict[str, int]:
        return {source: table.version for source, table in self._sections.items()}

    @property
    def _is_compacted(self) -> bool:
        """Whether the live tables are unchanged since the last completed archive run, and so have no duplicates."""
        return self.archive.notes.get("compacted") == self.versions

    def load(self, df: DataFrame, label: str = "") -> None:
        is_unchanged = " AND ".join(
            f"old.{column} <=> new.{column}" for column in DETAIL_COLUMNS
        )
        self.history.upsert(
            self._unless_archived(
                df, f"old.delivered_on IS NOT NULL OR {is_unchanged}"
            ),
            label,
        )

    def deliver(self, df: DataFrame, label: str = "") -> None:
        self.deliveries.append(
            self._unless_archived(df, "old.delivered_on >= new.delivered_on"), label
        )

    def record(self, verdicts_df: DataFrame, label: str = "") -> None:
        self.screened.append(self._unless_archived(verdicts_df, "true"), label)

    def read(
        self,
        key_filter: KeyFilter | None = None,
        gathered: bool = False,
        staged: bool = False,
        with_verdicts: bool = True,
    ) -> DataFrame:
        """Return the live rows, optionally filtered by card, each with the ``delivered_on`` or ``seq`` of its source.

        Args:
            gathered: co-locate rows by bucket so they can be written back. All rows are copied to scratch storage, and
                so outlive their source tables, except that the base is read in place if nothing can override it.
            staged: materialize subqueries that would otherwise be recomputed. Valid until the ``scratch.scope`` exits.
            with_verdicts: if false, exclude stream rows. They never override other rows, so their scan is skipped.
        """
        table_parts = [
            (table, parts)
            for table, parts in self._pieces()
            if with_verdicts or table is not self.screened
        ]
        base_df, *change_dfs = (
            table.scan(parts, key_filter).selectExpr(_align_columns(table))
            for table, parts in table_parts
        )
        if not change_dfs:
            return base_df.drop("_version")
        tables = {"base": base_df, "changes": reduce(DataFrame.union, change_dfs)}

        def materialize_subquery(subquery: str) -> str:
            subquery_df = self._spark.sql(
                f"SELECT {_COLUMNS}, _version FROM {subquery}", **tables
            )
            tables["staged"] = scratch.materialize(subquery_df)
            return "{staged}"

        queries = self._current(
            table_parts,
            is_bulk=not (key_filter and key_filter.are_few),
            stage=materialize_subquery if staged else None,
        )
        unchanged_df, resolved_df = (
            self._spark.sql(query, **tables) for query in queries
        )
        if not gathered:
            return unchanged_df.union(resolved_df)
        if all(table is self.screened for table, _ in table_parts[1:]):
            return buckets.colocate_by_bucket(
                resolved_df.where(_SOURCE_PREDICATES["stream"]),
                "card_id",
                in_place=base_df.drop("_version"),
            )
        return buckets.colocate_by_bucket(
            resolved_df, "card_id", in_place=scratch.materialize(unchanged_df)
        )

    def view_text(self) -> str:
        """Return the SQL for a catalog view equivalent to ``read`` over the ledger's current parts."""

        def build_scan_sql(table: Table, parts: Sequence[Part]) -> str:
            if not parts:
                return f"SELECT {', '.join(_align_columns(None))} WHERE false"
            parts_glob = (
                f"{table.location}/{{{','.join(part.name for part in parts)}}}".replace(
                    "`", "``"
                )
            )
            return f"SELECT {', '.join(_align_columns(table))} FROM parquet.`{parts_glob}/{{*,*/*}}.parquet`"

        base_scan, *change_scans = (build_scan_sql(*entry) for entry in self._pieces())
        template = (
            " UNION ALL ".join(self._current(self._pieces(), is_bulk=True))
            if change_scans
            else _SELECT_BASE
        )
        return template.format(
            base=f"({base_scan})", changes=f"({' UNION ALL '.join(change_scans)})"
        )

    def read_with_archive(self, key_filter: KeyFilter | None = None) -> DataFrame:
        """Return one row per live or archived transaction, tagged with its ``store``. Live rows take precedence."""
        live_df = self.read(key_filter).selectExpr("*", "'live' AS store")
        if not self.archive.version:
            return live_df
        archived_df = self.archive.read(key_filter).selectExpr(
            "*", "'archive' AS store"
        )
        if self._is_compacted and self.archive.notes["is_disjoint"]:
            return live_df.union(archived_df)
        # Only the keys are needed, so there is no need to resolve precedence between live versions.
        live_keys_df = reduce(
            DataFrame.union,
            (
                table.scan(parts, key_filter).select(*TRANSACTION_KEY)
                for table, parts in self._pieces()
            ),
        )
        override_keys_df = live_keys_df.where(
            f"ts < {start_of_day(self.archive.notes['before'])}"
        )
        if key_filter or not sieve.should_use_bloom_filter(
            self._spark, buckets.estimate_input_bytes(archived_df)
        ):
            return live_df.union(
                without(archived_df, override_keys_df, TRANSACTION_KEY)
            )
        candidates_df, unmatched_df = sieve.split(
            archived_df,
            override_keys_df,
            TRANSACTION_KEY,
            sieve.estimate_row_count(buckets.estimate_input_bytes(override_keys_df)),
        )
        return live_df.union(unmatched_df).union(
            without(candidates_df, override_keys_df, TRANSACTION_KEY)
        )

    def cards_touched_since(self, versions: Mapping[str, int]) -> DataFrame:
        change_dfs = (
            table.written_since(versions.get(source, 0))
            for source, table in self._sections.items()
        )
        return reduce(
            DataFrame.union, (df.select("card_id") for df in change_dfs)
        ).distinct()

    def move_to_archive(self, flagged_df: DataFrame, cutoff_date: date) -> list[str]:
        """Archive rows before ``cutoff_date`` that no profile needs, and rewrite the live tables with the rest.

        ``flagged_df`` is the result of ``read(gathered=True)`` with an ``is_basis`` flag for the old rows. This must not
        run concurrently with other writers. Tables are rewritten from lowest to highest precedence, so an interruption
        never exposes an overridden row.

        Returns:
            Superseded directories that were written by earlier runs and are therefore not deleted by this one.
        """
        should_archive = f"ts < {start_of_day(cutoff_date)} AND NOT is_basis"
        latest_cutoff = max(
            cutoff_date.isoformat(), self.archive.notes.get("before", "")
        )
        # A previously archived row may have been corrected since. It then stays in the archive, shadowed by the live row.
        is_disjoint = not self.archive.version or (
            self._is_compacted and self.archive.notes["is_disjoint"]
        )
        self.archive.upsert(
            flagged_df.where(should_archive), notes={"before": latest_cutoff}
        )
        for source, table in self._sections.items():
            if table.version:
                table.replace(
                    flagged_df.where(
                        f"NOT ({should_archive}) AND {_SOURCE_PREDICATES[source]}"
                    )
                )
        self.archive.annotate({"compacted": self.versions, "is_disjoint": is_disjoint})
        return [folder for table in self._sections.values() for folder in table.free()]

    def _current(
        self,
        table_parts: _TableParts,
        is_bulk: bool,
        stage: Callable[[str], str] | None = None,
    ) -> tuple[str, str]:
        """Build two queries over ``{base}`` and ``{changes}``: unchanged base rows, and the rest deduplicated by precedence.

        The base holds most of the history. A large base is Bloom-filtered so that only potentially conflicting rows are
        shuffled. The changes are too when they contain many verdicts, which, unlike corrections, rarely conflict.

        Args:
            stage: materializes a subquery and returns the placeholder that refers to it in the queries.
        """
        if self._is_compacted:
            return _SELECT_BASE, f"SELECT {_COLUMNS} FROM {{changes}}"
        base_size, *change_sizes = (
            sum(part.size for part in parts) for _, parts in table_parts
        )
        verdicts_size = sum(
            part.size
            for table, parts in table_parts
            if table is self.screened
            for part in parts
        )
        change_candidates_sql = "{changes}"
        passthrough_sql = ""
        if is_bulk and sieve.should_use_bloom_filter(self._spark, base_size):
            flagged_sql = sieve.build_bloom_filter_sql(
                "{base}",
                "{changes}",
                TRANSACTION_KEY,
                sieve.estimate_row_count(sum(change_sizes)),
            )
            unchanged_sql, base_candidates_sql = (
                f"{flagged_sql} WHERE {negation} {sieve.MIGHT_MATCH}"
                for negation in ("NOT", "")
            )
            if verdicts_size and sieve.should_use_bloom_filter(
                self._spark, verdicts_size
            ):
                if stage:
                    base_candidates_sql = stage(base_candidates_sql)
                    # The candidates set no new bits, so a same-sized Bloom filter built from them matches exactly those rows.
                    flagged_sql = sieve.build_bloom_filter_sql(
                        "{base}",
                        base_candidates_sql,
                        TRANSACTION_KEY,
                        sieve.estimate_row_count(sum(change_sizes)),
                    )
                    unchanged_sql = f"{flagged_sql} WHERE NOT {sieve.MIGHT_MATCH}"
                expected_conflicts = sieve.estimate_row_count(
                    sum(change_sizes)
                    - verdicts_size
                    + verdicts_size // _VERDICTS_PER_CONFLICT_CANDIDATE
                )
                flagged_sql = _flag_conflicting_changes_sql(
                    base_candidates_sql, expected_conflicts
                )
                change_candidates_sql = f"{flagged_sql} WHERE {sieve.MIGHT_MATCH}"
                passthrough_sql = f" UNION ALL SELECT {_COLUMNS} FROM {flagged_sql} WHERE NOT {sieve.MIGHT_MATCH}"
        else:
            join_clause = f"JOIN {{changes}} AS changes ON {_JOIN_CONDITION}"
            unchanged_sql, base_candidates_sql = (
                f"{{base}} AS base {join_type} {join_clause}"
                for join_type in ("ANTI", "SEMI")
            )
        ranked_sql = f"""
            SELECT *, row_number() OVER (PARTITION BY {", ".join(TRANSACTION_KEY)} ORDER BY {_PRECEDENCE}) AS place
            FROM (SELECT {_COLUMNS}, _version FROM {base_candidates_sql} UNION ALL SELECT {_COLUMNS}, _version FROM {change_candidates_sql})"""
        return (
            f"SELECT {_COLUMNS} FROM {unchanged_sql}",
            f"SELECT {_COLUMNS} FROM ({ranked_sql}) WHERE place = 1{passthrough_sql}",
        )

    def _pieces(self) -> _TableParts:
        """Return ``(table, parts)`` pairs: the history base first, then the remaining parts of each live table."""
        base_parts = self.history.parts[:1]
        change_parts = (
            (table, [part for part in table.parts if part not in base_parts])
            for table in self._sections.values()
        )
        return [
            (self.history, base_parts),
            *((table, parts) for table, parts in change_parts if parts),
        ]

    def _unless_archived(
        self, df: DataFrame, keep_archived_condition: str
    ) -> DataFrame:
        if not self.archive.version:
            return df
        join_condition = " AND ".join(
            [
                *(f"old.{column} = new.{column}" for column in TRANSACTION_KEY),
                f"({keep_archived_condition})",
            ]
        )
        before_cutoff_df = df.where(
            f"ts < {start_of_day(self.archive.notes['before'])}"
        )
        archived_df = self.archive.read(KeyFilter(before_cutoff_df, "card_id"))
        return df.alias("new").join(
            archived_df.alias("old"), F.expr(join_condition), "left_anti"
        )


def _flag_conflicting_changes_sql(
    base_candidates_sql: str, expected_conflicts: int
) -> str:
    """Flag ``{changes}`` rows whose key may repeat across the changes and base candidates. Shuffles only key hashes."""
    hash_expr = f"xxhash64({', '.join(TRANSACTION_KEY)}) AS _identity"
    duplicate_hashes_sql = f"""(
        SELECT _identity FROM (SELECT {hash_expr} FROM {base_candidates_sql} UNION ALL SELECT {hash_expr} FROM {{changes}})
        GROUP BY _identity HAVING count(*) > 1)"""
    return sieve.build_bloom_filter_sql(
        f"(SELECT *, {hash_expr} FROM {{changes}})",
        duplicate_hashes_sql,
        ["_identity"],
        expected_conflicts,
    )


def _align_columns(table: Table | None) -> list[str]:
    """Return select expressions for all ledger columns and ``_version``, with typed nulls for missing columns."""
    table_columns = [*schemas.names(table.schema), "_version"] if table else []
    fields = schemas.fields(f"{_ROW_SCHEMA}, _version bigint").items()
    return [
        name if name in table_columns else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in fields
    ]
