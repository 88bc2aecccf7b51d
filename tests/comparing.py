"""Helpers for comparing job results with reference SQL queries and with expected rows computed in Python."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from datetime import UTC, datetime
from operator import itemgetter
from pathlib import Path
from threading import RLock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from cardsieve.plans import statements
from cardsieve.plans.registry import get_all_jobs
from tests.made_up import SCHEMAS


def sample_folder(scale: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale


class DataSet:
    """A directory of input tables, with cached results of the Spark jobs and reference SQL queries run on it."""

    # Query planning dominates Spark's runtime on tables this small, so run several jobs concurrently.
    _pool = ThreadPoolExecutor(4)

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        settings: Mapping[str, str] | None = None,
    ):
        self.folder = str(folder)
        self._spark = spark
        self._settings = settings or {}
        self._runs: dict[str, Future] = {}
        self._lock = RLock()
        self._database = duckdb.connect()
        for table in SCHEMAS:
            self._database.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder / table}.parquet'"
            )

    def session(self) -> SparkSession:
        session = self._spark.newSession()
        for name, value in self._settings.items():
            session.conf.set(name, value)
        return session

    def start(self, job: str) -> Future:
        with self._lock:
            if job not in self._runs:
                job_fn = get_all_jobs()[job]
                session = self.session()
                self._runs[job] = self._pool.submit(
                    lambda: collect_rows(job_fn(session, self.folder))
                )
        return self._runs[job]

    def result(self, job: str) -> list[dict]:
        return self.start(job).result()

    def close(self) -> None:
        wait([future for future in self._runs.values() if not future.cancel()])

    def stated(self, name: str) -> list[dict]:
        with self._lock:
            for step in (*statements.resolve_dependencies(name), name):
                self._database.execute(
                    f"CREATE TABLE IF NOT EXISTS {step} AS {statements.text(step)}"
                )
        return self.query(f"SELECT * FROM {name}")

    def define(self, name: str, rows: Sequence[dict]) -> None:
        with self._lock:
            self._database.register(name, pa.Table.from_pylist(rows))

    def query(self, sql: str) -> list[dict]:
        with self._lock:
            result = self._database.execute(sql)
            columns = [column[0] for column in result.description]
            return [
                dict(zip(columns, map(_normalize_value, row)))
                for row in result.fetchall()
            ]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries, with timestamps in UTC regardless of the session or system time zone."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def group_rows(rows: Iterable[dict], *columns: str) -> dict[object, list[dict]]:
    groups, get_key = {}, itemgetter(*columns)
    for row in rows:
        groups.setdefault(get_key(row), []).append(row)
    return groups


def _sort_key(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.7e}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | Sequence[dict],
    expected: Sequence[dict],
    tolerance: float = 1e-8,
) -> None:
    """Assert that both results have the same columns in the same order, and the same rows in any order."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        assert all(
            _values_match(row[name], expected_row[name], tolerance)
            for name in expected_row
        ), f"{row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
