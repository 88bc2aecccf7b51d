"""Tests for how often full rows are shuffled and how many rows each task has to sort."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import recurrence, transactions
from cardsieve.operators.timeline import SLICE_ROWS_SETTING, Timeline
from cardsieve.plans import operations
from cardsieve.session import fork_session
from cardsieve.sources.inputs import Inputs
from cardsieve.storage import buckets, files, scratch
from cardsieve.storage.warehouse import Warehouse
from cardsieve.streaming import deduplication, variants
from cardsieve.streaming.screening import Screening
from tests.test_large_tables import ROWS, large_table_session, loaded, postings

MESSAGES, CARDS = 2000, 50
SMALL_TASK_SETTINGS = {
    "spark.cardsieve.taskRows": "250",
    "spark.sql.files.minPartitionNum": "2",
    "spark.sql.files.openCostInBytes": "0",
}


def count_shuffled_rows(df: DataFrame, column: str) -> float:
    """Execute ``df`` and sum the row counts of the shuffle stages whose output includes ``column``."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    counts_by_stage = dict(
        re.findall(
            r"ShuffleQueryStage \((\d+)\), Statistics\(.*rowCount=([\d.E+]+)", plan
        )
    )
    stages_with_column = re.findall(
        rf"\((\d+)\) ShuffleQueryStage\nOutput .*\b{column}#", plan
    )
    return sum(float(counts_by_stage.get(stage, 0)) for stage in stages_with_column)


def max_partition_rows(df: DataFrame) -> int:
    return max(df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect())


def with_small_tasks(spark: SparkSession, bucket_bytes: int = 1 << 30) -> SparkSession:
    return fork_session(
        large_table_session(spark, bucket_bytes), overrides=SMALL_TASK_SETTINGS
    )


def make_screener(
    screening_cls: type[Screening], spark: SparkSession, warehouse_path
) -> Screening:
    """Create a screening job with a synthetic lookup table where every card has a limit of 1000 and a score of 500."""
    warehouse = Warehouse(large_table_session(spark, 1 << 30), str(warehouse_path))
    lookup_df = warehouse.spark.range(CARDS, numPartitions=1).selectExpr(
        *(f"string(id) AS {name}" for name in ("card_id", "member_id")),
        *(
            f"'1' AS {name}"
            for name in ("joining_date", "purchase_date", "country", "city", "postcode")
        ),
        "'01-06-2024 10:00:00' AS transaction_date",
        "1L AS amount",
        "1000L AS limit",
        "500 AS score",
    )
    warehouse.lookup().profiles.replace(lookup_df)
    return screening_cls(
        warehouse, warehouse.spark.sql("SELECT '1' AS postcode, 0D AS lat, 0D AS lon")
    )


def make_message_batch(
    screener: Screening, card: str = f"id % {CARDS}", repeats: int = 0
) -> DataFrame:
    """Build synthetic messages a minute apart from 1 July 2024, with amounts from 0 up, duplicating the first ``repeats``."""
    payload_expr = f"""to_json(named_struct(
        'card_id', {card}, 'member_id', 1, 'amount', id, 'postcode', '1', 'pos_id', 1,
        'transaction_dt', date_format(arrival_ts, 'dd-MM-yyyy HH:mm:ss')))"""
    records_df = (
        screener.spark.range(MESSAGES + repeats, numPartitions=2)
        .selectExpr("id AS seq", f"id % {MESSAGES} AS id")
        .selectExpr(
            "*",
            "timestampadd(MINUTE, id, TIMESTAMP '2024-07-01 00:00:00Z') AS arrival_ts",
        )
        .selectExpr(
            "seq", "0 AS topic_partition", "arrival_ts", f"{payload_expr} AS payload"
        )
    )
    return scratch.materialize(screener.prepare(records_df))


@pytest.fixture
def messages_shuffled(monkeypatch):
    """Return a function that sums ``count_shuffled_rows`` over a batch's writes, using several tasks to simulate a large batch."""

    def count_batch_shuffled_rows(
        screener: Screening, batch_df: DataFrame, column: str = "pos_id"
    ) -> float:
        counts, original_writer = [], files.parquet_writer

        def counting_writer(df: DataFrame):
            counts.append(count_shuffled_rows(df, column))
            return original_writer(df)

        with monkeypatch.context() as patch:
            patch.setattr(files, "parquet_writer", counting_writer)
            patch.setattr(
                "cardsieve.operators.recurrence._STEPS_PER_TASK", MESSAGES // 3
            )
            screener.process(batch_df, "batch")
        return sum(counts)

    return count_batch_shuffled_rows


def test_ledger_read_parallelism_scales_with_size(spark, tmp_path):
    warehouse = Warehouse(with_small_tasks(spark), str(tmp_path))
    warehouse.ledger().load(
        transactions.filter_valid_postings(postings(warehouse.spark))
    )
    ledger_df = warehouse.ledger().read()
    assert ledger_df.count() == ROWS and max_partition_rows(ledger_df) < ROWS / 5


def test_verdicts_without_key_conflicts_are_not_shuffled(spark, tmp_path):
    warehouse = loaded(spark, tmp_path)
    ledger = warehouse.ledger()
    shifted_amount_expr = f"if(amount < 20, amount, amount + {ROWS}) AS amount"
    verdicts_df = ledger.history.read().selectExpr(
        "* EXCEPT (amount)", shifted_amount_expr
    )
    ledger.record(verdicts_df.selectExpr("*", "1L AS seq"))
    ledger.record(
        verdicts_df.where(f"amount < {ROWS + 40}").selectExpr("*", "2L AS seq")
    )
    for ledger_df in (ledger.read(), warehouse.spark.table(warehouse.declare_ledger())):
        assert 0 < count_shuffled_rows(ledger_df, "pos_id") < ROWS / 4
        assert dict(ledger_df.groupBy("seq").count().collect()) == {
            None: ROWS,
            1: ROWS - 20,
        }


def test_score_feed_adds_no_message_shuffle(spark, tmp_path, messages_shuffled):
    baseline = make_screener(Screening, spark, tmp_path / "plain")
    feed_screener = make_screener(
        variants.ScoreFeedScreening, spark, tmp_path / "following"
    )
    updates_sql = """VALUES ('7', 700, DATE '2024-07-01'), ('7', 100, DATE '2024-07-01'), ('7', 900, DATE '2024-07-02')
                 AS updates(member_id, score, delivered_on)"""
    variants._get_score_updates_table(feed_screener.warehouse).append(
        feed_screener.spark.sql(updates_sql)
    )
    assert (
        messages_shuffled(feed_screener, make_message_batch(feed_screener))
        == messages_shuffled(baseline, make_message_batch(baseline))
        > 0
    )
    applied_scores_df = (
        feed_screener.verdicts()
        .where("card_id = '7'")
        .selectExpr("day(arrival_ts)", "score", "day(score_date)")
    )
    assert set(applied_scores_df.collect()) == {(1, 500, None), (2, 100, 1)}


def test_history_load_parallelism_scales_with_size(spark, tmp_path):
    postings(spark).write.option("parquet.block.size", 4000).parquet(
        str(tmp_path / "card_transactions.parquet")
    )
    history_df = Inputs(
        with_small_tasks(spark, files.size(spark, str(tmp_path)) * 2 // 3),
        str(tmp_path),
    ).history()
    repartitioned_df = buckets.repartition_by_shard(history_df, "card_id", "amount")
    assert (
        max_partition_rows(history_df) < ROWS / 12
        and max_partition_rows(repartitioned_df) < ROWS / 12
    )
    assert repartitioned_df.count() == ROWS


def test_bulk_card_inquiry_shuffles_matching_rows_once(spark, tmp_path):
    warehouse = loaded(spark, tmp_path)
    num_cards = buckets.MAX_LISTED_KEYS + 1
    ledger = warehouse.ledger()
    corrections_df = ledger.history.read().where("amount < 50").drop("status")
    ledger.deliver(
        corrections_df.selectExpr(
            "*", "'FRAUD' AS status", "DATE '2024-07-02' AS delivered_on"
        )
    )
    result_df = operations.inquire(
        warehouse,
        warehouse.spark.range(num_cards).selectExpr("string(2 * id) AS card_id"),
    )
    assert 0 < count_shuffled_rows(result_df, "pos_id") < 0.6 * ROWS
    status_counts = dict(result_df.groupBy("status").count().collect())
    assert status_counts == {
        "FRAUD": 25,
        "GENUINE": ROWS // 2 - 25,
        None: num_cards - 250,
    }


@pytest.mark.parametrize("slice_rows", [200, MESSAGES])
def test_large_batch_shuffles_each_message_once(
    spark, tmp_path, messages_shuffled, slice_rows
):
    screener = make_screener(
        Screening,
        fork_session(spark, overrides={SLICE_ROWS_SETTING: str(slice_rows)}),
        tmp_path,
    )
    card_expr = f"CASE WHEN id >= {MESSAGES - 30} THEN {CARDS} WHEN id % 3 < 2 THEN id % 3 ELSE id % {CARDS} END"
    assert (
        0.9 * MESSAGES
        < messages_shuffled(
            screener, make_message_batch(screener, card_expr, repeats=20)
        )
        < 1.1 * MESSAGES
    )
    assert dict(screener.verdicts().groupBy("status").count().collect()) == {
        "GENUINE": 1000,
        "FRAUD": MESSAGES - 1030,
    }
    reason_counts_df = (
        screener.quarantine().where("payload IS NOT NULL").groupBy("reason").count()
    )
    assert dict(reason_counts_df.collect()) == {"unknown_card": 30, "duplicate": 20}


def test_recurrence_parallelism_scales_with_row_count(spark):
    df = (
        with_small_tasks(spark).range(ROWS).selectExpr("string(id % 500) AS card", "id")
    )
    running_count = recurrence.Recurrence(
        "seen",
        ["0L"],
        ["id"],
        lambda state, _: ([state[0] + 1], (state[0],)),
        "n bigint",
    )
    result_df = recurrence.fold(Timeline.of(df, ["card"], "id"), [running_count])
    assert max_partition_rows(result_df) < ROWS / 12
    assert result_df.where("seen.n = id DIV 500").count() == ROWS


def test_batch_has_count_rows_only_for_duplicate_transactions(spark, tmp_path):
    batch_df = make_message_batch(make_screener(Screening, spark, tmp_path), repeats=20)
    assert batch_df.where("seq IS NULL").count() == 20
    assert sorted(
        row.seq for row in deduplication.deduplicate_batch(batch_df).collect()
    ) == list(range(MESSAGES))


def test_dashboard_joins_declined_cards_once(
    spark, tmp_path, messages_shuffled, monkeypatch
):
    monkeypatch.setattr(buckets, "MAX_LISTED_KEYS", 10)
    screener = make_screener(variants.DashboardScreening, spark, tmp_path)
    batch_df = make_message_batch(screener)
    num_card_hours = MESSAGES // 60 * CARDS + MESSAGES % 60
    previous_df = batch_df.where("seq IS NOT NULL")
    previous_df = previous_df.selectExpr(
        "*", "'scored' AS outcome", "'FRAUD' AS status", "'1' AS country"
    )
    screener._update_hours(previous_df, "earlier")
    assert 0 < messages_shuffled(screener, batch_df, "entry") < 2 * num_card_hours
    totals_df = screener.hours().selectExpr(
        "count(*)", "sum(genuine)", "sum(fraud)", "sum(fraud_cards)"
    )
    assert totals_df.first() == (
        MESSAGES // 60 + 1,
        1000,
        2 * MESSAGES - 1000,
        num_card_hours,
    )
