"""Reproduce the legacy system's keys and defects to reconcile a migration against its stores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardsieve import schemas
from cardsieve.functions import exprs, keys, once
from cardsieve.functions.numbers import is_finite
from cardsieve.functions.times import (
    parse_time,
    parse_time_leniently,
    twelve_hour_clock,
)
from cardsieve.operators import profiles, screening
from cardsieve.operators.places import geocode
from cardsieve.operators.relational import first_row_per_key, create_literal_df
from cardsieve.operators.timeline import Timeline
from cardsieve.operators.transactions import get_distinct_transaction_keys
from cardsieve.storage import scratch

_COLUMNS = schemas.names(schemas.TRANSACTION)
HAS_LEGACY_BATCH_KEY = f"{keys.is_card_number('card_id')} AND {is_finite('amount')}"


def deduplicate_by_batch_key(history: DataFrame) -> DataFrame:
    """Keep one posting per legacy batch key, with the number of rows that shared the key in ``source_rows``."""
    postings = history.where(HAS_LEGACY_BATCH_KEY).selectExpr(
        "*", f"{keys.legacy_batch_key('card_id', 'amount')} AS unique_id"
    )
    agg_exprs = exprs(
        "count(*) AS source_rows", f"min(struct({', '.join(_COLUMNS)})) AS kept"
    )
    return (
        postings.groupBy("unique_id")
        .agg(*agg_exprs)
        .select("unique_id", "source_rows", "kept.*")
    )


def compute_message_keys(messages: DataFrame) -> DataFrame:
    """Compute each parsed message's legacy stream key from both its correct timestamp and its 12-hour timestamp."""
    legacy_key_input = keys.legacy_stream_key_input(
        "card_id", "amount", twelve_hour_clock("ts")
    )
    return messages.selectExpr(
        "seq",
        f"{keys.legacy_stream_key_input('card_id', 'amount', 'ts')} AS key_text",
        f"string({keys.checksum('key_text')}) AS unique_id",
        f"string({keys.checksum(legacy_key_input)}) AS legacy_id",
    )


def count_key_collisions(history: DataFrame) -> DataFrame:
    """Count the distinct transactions that would overwrite each other under each of the two 32-bit key strategies."""
    strategies = {
        "sum": keys.legacy_batch_key("card_id", "amount"),
        "content": keys.checksum(
            keys.legacy_stream_key_input("card_id", "amount", "ts")
        ),
    }
    stack_args = ", ".join(
        f"'{strategy}', {key}" for strategy, key in strategies.items()
    )
    totals = (
        get_distinct_transaction_keys(history.where(keys.is_card_number("card_id")))
        # Prefix a 1 so that IDs differing only in leading zeros stay distinct after the cast.
        .selectExpr(
            f"stack(2, {stack_args}) AS (strategy, key)",
            "bigint('1' || card_id) AS card",
        )
        .groupBy("strategy", "key")
        .agg(*exprs("count(*) AS sharing", "min(card) < max(card) AS spans_cards"))
        .groupBy("strategy")
        .agg(
            *exprs(
                "sum(sharing) AS transactions",
                "count(*) AS distinct_keys",
                "sum(sharing - 1) AS lost",
                "count_if(sharing > 1) AS shared_keys",
                "count_if(spans_cards) AS cross_card_keys",
                "max(sharing) AS largest_group",
            )
        )
    )
    strategy_names = create_literal_df(
        history.sparkSession, "strategy string", ([strategy] for strategy in strategies)
    )
    return strategy_names.join(totals, "strategy", "left").fillna(0)


def replay_stores(
    history: DataFrame,
    holders: DataFrame,
    decoded: DataFrame,
    postcodes: DataFrame,
    restarts_after: Sequence[int],
) -> tuple[DataFrame, DataFrame]:
    """Rebuild the ledger and the lookup table as the legacy system would have written them.

    All legacy defects are reproduced:

    - History is deduplicated by the sum key before profiles are built from it.
    - An ambiguous card is assigned one of its candidate profiles.
    - A message is dropped if its card's limit overflows 32 bits.
    - Timestamps are parsed leniently on a 12-hour clock.
    - Duplicate messages are screened again.
    - Writes are upserts on a 32-bit key, so the last write wins.
    - Each restart replays the topic from the beginning against card positions that have already advanced.
    - All of a card's messages are dropped if its last timestamp cannot be parsed even leniently.

    Args:
        restarts_after: the last ``seq`` processed by each interrupted run.
    """
    loaded = scratch.materialize(
        deduplicate_by_batch_key(history).selectExpr(
            "*", f"{parse_time('transaction_dt')} AS ts"
        )
    )
    lookup = profiles.build_candidate_profiles(
        profiles.compute_card_activity(loaded), holders
    )
    lookup = scratch.materialize(lookup.select(profiles.PROFILE_COLUMNS))
    reparsed = decoded.where("error IS NULL OR error = 'bad_time'").selectExpr(
        "* EXCEPT (ts, error)",
        f"{once(parse_time_leniently('transaction_dt'))} AS ts",
        "string(NULL) AS error",
    )
    messages = scratch.materialize(geocode(reparsed.where("ts IS NOT NULL"), postcodes))

    writes = loaded.selectExpr(
        "unique_id", *_COLUMNS, "0 AS run", "bigint(NULL) AS seq"
    )
    for run, last_seq in enumerate([*restarts_after, None], start=1):
        consumed = (
            messages if last_seq is None else messages.where(f"seq <= {last_seq}L")
        )
        verdicts = scratch.materialize(
            _screen_all_messages(consumed, lookup, postcodes)
        )
        stream_key = keys.checksum(
            keys.legacy_stream_key_input("card_id", "amount", "ts")
        )
        writes = writes.union(
            screening.to_ledger_rows(verdicts).selectExpr(
                stream_key, *_COLUMNS, str(run), "seq"
            )
        )
        lookup = profiles.update_profile_positions(
            lookup, screening.get_last_positions(verdicts), even_backward=True
        )
    return first_row_per_key(writes, ["unique_id"], "run DESC, seq DESC"), lookup


def _screen_all_messages(
    messages: DataFrame, lookup: DataFrame, postcodes: DataFrame
) -> DataFrame:
    valid_profiles = lookup.where("try_cast(`limit` AS INT) IS NOT NULL")
    last_timestamps = valid_profiles.selectExpr(
        "card_id", f"{parse_time_leniently('transaction_date')} AS from_ts"
    )
    cards = (
        screening.card_terms(valid_profiles, postcodes)
        .drop("from_ts")
        .join(last_timestamps.dropna(), "card_id")
    )
    valid_messages = screening.validate_messages(messages, cards).where(
        "rejection IS NULL"
    )
    verdicts = screening.judge(Timeline.store(valid_messages, ["card_id"], "seq"))
    return verdicts.select("seq", "ts", "lat", "lon", *_COLUMNS)


def reconcile(legacy_ledger: DataFrame, ledger: DataFrame) -> DataFrame:
    """Full outer join the two ledgers on card, amount and timestamp string, and compare their statuses."""
    join_keys = ["card_id", "amount", "transaction_dt"]
    legacy = legacy_ledger.selectExpr(
        *join_keys,
        "unique_id AS legacy_id",
        "run AS legacy_run",
        "status AS legacy_status",
    )
    current = ledger.selectExpr(*join_keys, "status", "true AS is_current")
    return legacy.join(current, join_keys, "full").selectExpr(
        "* EXCEPT (is_current)",
        """CASE WHEN legacy_id IS NULL THEN 'lost_by_legacy'
                WHEN is_current IS NULL THEN 'only_in_legacy'
                WHEN legacy_status <=> status THEN 'agree'
                ELSE 'status_differs' END AS finding""",
    )
