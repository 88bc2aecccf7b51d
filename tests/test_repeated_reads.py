"""Tests that guard against redundant scans of micro-batches and the ledger."""

from collections import Counter
from collections.abc import Iterator
from datetime import date

import pytest
from pyspark.sql import DataFrame

from cardsieve.operators import sieve
from cardsieve.operators.profiles import build_lookup
from cardsieve.plans import operations, profiles
from cardsieve.sources.inputs import Inputs
from cardsieve.storage import files, retention, scratch
from cardsieve.storage.warehouse import Warehouse
from cardsieve.streaming.operation import ScreeningPipeline
from cardsieve.streaming.screening import Screening
from tests.made_up import write_tables
from tests.test_data_movement import CARDS, MESSAGES, make_message_batch, make_screener
from tests.test_large_tables import ROWS, loaded


def iter_file_scans(plan) -> Iterator:
    """Yield the file scan nodes of an executed plan. Reused exchanges contribute no scans."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        yield plan
    elif node_type == "AdaptiveSparkPlanExec":
        yield from iter_file_scans(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from iter_file_scans(plan.plan())
    else:
        children = plan.children()
        for index in range(children.size()):
            yield from iter_file_scans(children.apply(index))


def count_rows_read(df: DataFrame) -> Counter:
    """Execute the DataFrame and return the number of rows scanned per root path."""
    df.collect()
    counts_by_path = Counter()
    for scan in iter_file_scans(df._jdf.queryExecution().executedPlan()):
        counts_by_path[scan.relation().location().rootPaths().head().toString()] += (
            scan.metrics().apply("numOutputRows").value()
        )
    return counts_by_path


def under(counts_by_path: Counter, path_prefix: str) -> int:
    return sum(
        row_count
        for path, row_count in counts_by_path.items()
        if path.startswith(path_prefix)
    )


@pytest.fixture
def read_by_writes(monkeypatch) -> Counter:
    """Accumulate ``count_rows_read`` over all subsequent Parquet writes."""
    counts_by_path = Counter()
    original_writer = files.parquet_writer
    monkeypatch.setattr(
        files,
        "parquet_writer",
        lambda df: counts_by_path.update(count_rows_read(df)) or original_writer(df),
    )
    return counts_by_path


def test_large_batch_is_scanned_once_for_all_potential_rejects(
    spark, tmp_path, read_by_writes
):
    screener = make_screener(Screening, spark, tmp_path)
    batch_df = make_message_batch(
        screener,
        f"CASE id % 10 WHEN 0 THEN NULL WHEN 1 THEN {CARDS} ELSE id % {CARDS} END",
        repeats=20,
    )
    screener.process(batch_df, "batch")
    assert (
        0
        < under(
            read_by_writes,
            batch_df.inputFiles()[0].replace("///", "/").rpartition("/")[0],
        )
        < 5.5 * MESSAGES
    )
    outcome_counts = dict(
        screener.decisions.read().groupBy("outcome").count().collect()
    )
    assert outcome_counts == {
        "scored": 1600,
        "duplicate": 16,
        "bad_number": 202,
        "unknown_card": 202,
    }


def test_large_batch_path_writes_no_decisions_for_empty_input(spark, tmp_path):
    screener = make_screener(Screening, spark, tmp_path)
    screener.process(
        scratch.materialize(make_message_batch(screener).limit(0)), "batch"
    )
    assert screener.decisions.has("batch") and screener.decisions.read().isEmpty()


def test_sub_batches_share_one_duplicate_search(spark, tmp_path, monkeypatch):
    def apply_delivery(_, label: str) -> None:
        """Upsert one profile. The second delivery inserts a new card."""
        card_id = CARDS if label.endswith("second") else 0
        profiles_table.upsert(
            profiles_table.read()
            .where("card_id = '0'")
            .replace("0", str(card_id), "card_id")
        )

    pipeline = make_screener(
        lambda warehouse, postcodes: ScreeningPipeline(
            warehouse, postcodes, None, apply_delivery
        ),
        spark,
        tmp_path,
    )
    profiles_table = pipeline.warehouse.lookup().profiles
    search_calls = []
    original_search = Screening._possible_repeats
    due_deliveries = [
        (date(2024, 6, 1), "first", 2),
        (date(2024, 6, 2), "second", MESSAGES),
    ]
    monkeypatch.setattr(pipeline, "_due", lambda *_: due_deliveries)
    monkeypatch.setattr(
        Screening,
        "_possible_repeats",
        lambda *args: search_calls.append(args[-1]) or original_search(*args),
    )
    pipeline.process(
        make_message_batch(pipeline, f"if(id = 5, {CARDS}, id % {CARDS})", repeats=20),
        "batch",
    )
    assert search_calls == [False, True]
    new_card_df = (
        pipeline.decisions.read().where(f"card_id = '{CARDS}'").select("seq", "outcome")
    )
    assert dict(new_card_df.collect()) == {5: "unknown_card", MESSAGES + 5: "scored"}
    assert pipeline.quarantine().where("reason = 'duplicate'").count() == 19


def seed_conflicting_verdicts(
    warehouse: Warehouse, with_corrections: bool = True
) -> Warehouse:
    """Record 200 synthetic verdicts twice (20 duplicate the history, one has a null card ID) and optionally correct 20 rows."""
    ledger = warehouse.ledger()
    seed_df = ledger.history.read().where("amount < 200")
    verdicts_df = seed_df.selectExpr(
        "* EXCEPT (card_id, amount, ts)",
        "if(amount = 99, NULL, card_id) AS card_id",
        f"if(amount < 20, amount, amount + {ROWS}) AS amount",
        "if(amount < 100, ts, ts + INTERVAL 2 YEARS) AS ts",
    )
    for seq in (1, 2):
        ledger.record(verdicts_df.selectExpr("*", f"{seq}L AS seq"))
    if with_corrections:
        corrections_df = (
            ledger.history.read()
            .where(f"amount % {ROWS // 2} BETWEEN 15 AND 24")
            .drop("status")
        )
        ledger.deliver(
            corrections_df.selectExpr(
                "*", "string(NULL) AS status", "DATE '2024-07-02' AS delivered_on"
            )
        )
    return warehouse


@pytest.mark.parametrize("cells", [1, 1000])
def test_staged_read_scans_history_twice(
    spark, tmp_path, read_by_writes, monkeypatch, cells
):
    monkeypatch.setattr(sieve, "_MAX_CELLS", cells)
    ledger = seed_conflicting_verdicts(loaded(spark, tmp_path)).ledger()
    read_by_writes.clear()
    rows = scratch.materialize(ledger.read(staged=True)).collect()
    assert under(read_by_writes, ledger.history.location) == 2 * ROWS
    assert len(rows) == ROWS + 180 and set(rows) == set(ledger.read().collect())


def test_refresh_without_verdicts_does_not_scan_screened_table(
    spark, tmp_path, read_by_writes
):
    warehouse = loaded(spark, tmp_path / "warehouse", card="id % 2000")
    members = [
        (card_id, "m", None, None, None, None)
        for card_id in (None, "0", *map(str, range(50)))
    ]
    inputs = Inputs(
        warehouse.spark,
        str(write_tables(tmp_path, card_members=members, member_scores=[("m", 500)])),
    )
    initial_profiles = set(profiles.publish_lookup(inputs, warehouse).collect())
    ledger = seed_conflicting_verdicts(warehouse).ledger()
    read_by_writes.clear()
    profiles.refresh_lookup(inputs, warehouse, with_verdicts=False)
    assert under(read_by_writes, ledger.screened.location) == 0
    assert under(read_by_writes, ledger.history.location) == 2 * ROWS
    rebuilt_df = build_lookup(
        ledger.read().where("seq IS NULL"), profiles.get_initial_holders(inputs)
    )
    assert (
        set(warehouse.lookup().profiles.read().collect())
        == set(rebuilt_df.collect())
        != initial_profiles
    )


@pytest.mark.parametrize(("is_corrected", "passes"), [(False, 6), (True, 7)])
def test_archiving_does_not_recompute_intermediate_results(
    spark, tmp_path, read_by_writes, is_corrected, passes
):
    warehouse = seed_conflicting_verdicts(
        loaded(spark, tmp_path, card="if(id < 5, -1, id % 100)"), is_corrected
    )
    warehouse.spark.conf.set(retention.RETAIN_SETTING, "0")
    rows_before = Counter(warehouse.ledger().read().collect())
    read_by_writes.clear()
    operations.archive(warehouse, date(2024, 1, 1))
    rows_after = warehouse.ledger().read_with_archive().collect()
    assert Counter(row[:-1] for row in rows_after) == rows_before
    assert Counter(row.store for row in rows_after) == {
        "live": ROWS // 2 + 105,
        "archive": ROWS // 2 + 75,
    }
    assert 0 < read_by_writes.total() < passes * ROWS


def test_live_and_archive_are_scanned_once_and_later_corrections_take_precedence(
    spark, tmp_path
):
    warehouse = seed_conflicting_verdicts(loaded(spark, tmp_path))
    operations.archive(warehouse, date(2024, 1, 1))
    ledger = warehouse.ledger()
    assert count_rows_read(ledger.read_with_archive()).total() == ROWS + 180

    # Mark the card's later rows as fraud so that its profile depends on archived rows.
    card_df = (
        ledger.read_with_archive()
        .where("card_id = '300'")
        .drop("status", "delivered_on")
    )
    status_expr = f"if(amount < {ROWS // 2}, 'GENUINE', 'FRAUD') AS status"
    ledger.deliver(
        card_df.selectExpr("*", status_expr, "DATE '2024-07-09' AS delivered_on")
    )
    corrected_rows = warehouse.ledger().read_with_archive().collect()
    assert len(corrected_rows) == ROWS + 180 and {
        row.store for row in corrected_rows if row.card_id == "300"
    } == {"live"}
    operations.archive(warehouse, date(2024, 1, 1))
    assert Counter(warehouse.ledger().read_with_archive().collect()) == Counter(
        corrected_rows
    )
