"""Fraud and activity aggregates over the ledger, by day, location, terminal and score."""

from pyspark.sql import DataFrame

from cardsieve.functions import exprs
from cardsieve.functions.rules import IS_FRAUD
from cardsieve.functions.times import utc_date, utc_month
from cardsieve.operators.dimensions import get_home_locations, get_min_scores
from cardsieve.operators.relational import top_n_per_key

_FRAUD_TRANSACTIONS = f"count_if({IS_FRAUD}) AS fraud_transactions"
_FRAUD_AMOUNT = f"sum(if({IS_FRAUD}, amount, 0)) AS fraud_amount"

# 2^14 registers give a standard error of 0.8%. Low-cardinality sketches use a sparse representation.
_SKETCH_BITS = 14


def _sum_columns(*names: str) -> list:
    return exprs(*(f"coalesce(sum({name}), 0) AS {name}" for name in names))


def summarize_by_day(ledger: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Aggregate volume, fraud and losses by day, with a rolling fraud rate over the ``trailing_days`` ending that day."""
    daily_totals = ledger.groupBy(*exprs(f"{utc_date('ts')} AS day")).agg(
        *exprs(
            "count(*) AS transactions",
            "count(DISTINCT card_id) AS cards",
            "sum(amount) AS total_amount",
            _FRAUD_TRANSACTIONS,
            _FRAUD_AMOUNT,
        )
    )
    exploded = daily_totals.selectExpr(
        "struct(*) AS totals", f"explode(sequence(0, {trailing_days - 1})) AS later"
    )
    rolling_rates = exploded.groupBy(*exprs("date_add(totals.day, later)")).agg(
        *exprs(
            "max(totals) FILTER (WHERE later = 0) AS own",
            "sum(totals.fraud_transactions) / sum(totals.transactions) AS rate",
        )
    )
    return rolling_rates.where("own IS NOT NULL").selectExpr(
        "own.*", f"rate AS fraud_rate_{trailing_days}d"
    )


def summarize_by_geography(ledger: DataFrame, members: DataFrame) -> DataFrame:
    """Roll up totals by cardholder city, country and overall. Card counts are additive, as each has one home location."""
    measures = ("transactions", "cards", "fraud_transactions", "fraud_amount")
    card_totals = ledger.groupBy("card_id").agg(
        *exprs("count(*) AS transactions", _FRAUD_TRANSACTIONS, _FRAUD_AMOUNT)
    )
    rollup_levels = "stack(3, 'city', country, city, 'country', country, NULL, 'total', NULL, NULL) AS (level, country, city)"
    with_location = card_totals.selectExpr("*", "1L AS cards").join(
        get_home_locations(members), "card_id", "left"
    )
    total_placeholder = ledger.sparkSession.sql("SELECT 'total' AS level")
    stacked = with_location.selectExpr(rollup_levels, *measures).unionByName(
        total_placeholder, allowMissingColumns=True
    )
    return stacked.groupBy("level", "country", "city").agg(*_sum_columns(*measures))


def rank_terminals(ledger: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's ``top_n`` terminals by number of defrauded cards."""
    terminal_stats = (
        ledger.where("pos_id IS NOT NULL")
        .groupBy(*exprs(f"{utc_month('ts')} AS month"), "pos_id")
        .agg(
            *exprs(
                "count(*) AS transactions",
                _FRAUD_TRANSACTIONS,
                f"count(DISTINCT if({IS_FRAUD}, card_id, NULL)) AS fraud_cards",
                _FRAUD_AMOUNT,
            )
        )
        .where("fraud_transactions > 0")
    )
    ranked = top_n_per_key(
        terminal_stats,
        ["month"],
        "fraud_cards DESC, fraud_transactions DESC, pos_id",
        top_n,
        "position",
    )
    return ranked.select("month", "position", *terminal_stats.columns[1:])


def summarize_by_score_band(
    ledger: DataFrame, scores: DataFrame, band_width: int = 100
) -> DataFrame:
    """Compute fraud rates by score band, using each member's minimum score. Upper bounds are inclusive."""
    member_totals = ledger.groupBy("member_id").agg(
        *exprs("count(*) AS transactions", _FRAUD_TRANSACTIONS)
    )
    return (
        member_totals.join(get_min_scores(scores), "member_id", "left")
        .groupBy(*exprs(f"ceil(score / {band_width}) * {band_width} AS band_top"))
        .agg(
            *exprs("count(member_id) AS members"),
            *_sum_columns("transactions", "fraud_transactions"),
        )
        .selectExpr("*", "fraud_transactions / transactions AS fraud_rate")
    )


def activity_sketches(ledger: DataFrame) -> DataFrame:
    """Compute the transaction count and a HyperLogLog sketch of card IDs per postcode and month."""
    # Hash the card ID first, because the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(card_id), {_SKETCH_BITS}) AS card_sketch"
    grouped = ledger.where("postcode IS NOT NULL").groupBy(
        "postcode", *exprs(f"{utc_month('ts')} AS month")
    )
    return grouped.agg(*exprs("count(*) AS transactions", sketch_expr))


def estimate_active_cards(sketches: DataFrame) -> DataFrame:
    """Merge ``activity_sketches`` from any number of periods by (postcode, month), postcode, month and overall."""
    grouping_sets = "stack(4, postcode, month, postcode, NULL, NULL, month, NULL, NULL) AS (postcode, month)"
    total_placeholder = sketches.sparkSession.sql("SELECT 0L AS transactions")
    return (
        sketches.selectExpr(grouping_sets, "transactions", "card_sketch")
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("postcode", "month")
        .agg(
            *_sum_columns("transactions"),
            *exprs("hll_sketch_estimate(hll_union_agg(card_sketch, true)) AS cards"),
        )
    )
