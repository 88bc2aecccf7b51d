"""Data quality reports on input defects and the cards and messages whose screening they affect."""

from pyspark.sql import DataFrame

from cardsieve.functions import exprs
from cardsieve.functions.numbers import is_finite
from cardsieve.functions.rules import IS_LABELLED
from cardsieve.functions.times import parse_time, utc_month
from cardsieve.operators.places import geocode
from cardsieve.operators.profiles import compute_card_activity, build_card_holders
from cardsieve.operators.relational import attach


def _listed_cards(members: DataFrame) -> DataFrame:
    return members.selectExpr("card_id", "true AS listed").distinct()


def count_history_defects(
    history: DataFrame, members: DataFrame, postcodes: DataFrame
) -> DataFrame:
    """Count history rows with each defect by purchase month. Rows without a valid timestamp have a null month."""
    defect_conditions = {
        "no_card": "card_id IS NULL",
        "unlisted_card": "card_id IS NOT NULL AND listed IS NULL",
        "bad_amount": f"NOT {is_finite('amount')}",
        "unlocated": "lat IS NULL",
        "no_status": "status IS NULL",
        "odd_status": f"NOT {IS_LABELLED}",
    }
    deduplicated = history.groupBy(history.columns).agg(*exprs("count(*) AS copies"))
    return (
        geocode(attach(deduplicated, _listed_cards(members), "card_id"), postcodes)
        .selectExpr("*", f"{parse_time('transaction_dt')} AS ts")
        .groupBy(*exprs(f"{utc_month('ts')} AS month"))
        .agg(
            *exprs("sum(copies) AS total_rows", "sum(copies - 1) AS repeated_rows"),
            *exprs(
                *(
                    f"sum(if({condition}, copies, 0)) AS {name}"
                    for name, condition in defect_conditions.items()
                )
            ),
        )
    )


def find_coverage_gaps(
    history: DataFrame,
    ledger: DataFrame,
    members: DataFrame,
    scores: DataFrame,
    postcodes: DataFrame,
) -> DataFrame:
    """Find cards in the history or card dimension that cannot be screened, with the first applicable reason."""
    card_records = (
        history.select("card_id")
        .unionByName(
            members.selectExpr("card_id", "true AS listed"), allowMissingColumns=True
        )
        .unionByName(ledger.select("card_id", "ts"), allowMissingColumns=True)
        .where("card_id IS NOT NULL")
    )
    cards = (
        card_records.groupBy("card_id")
        .agg(*exprs("bool_or(listed) AS listed", "count(ts) AS transactions"))
        .join(compute_card_activity(ledger), "card_id", "left")
        .join(build_card_holders(members, scores), "card_id", "left")
    )
    reason = """CASE WHEN listed IS NULL THEN 'not_listed'
                     WHEN transactions = 0 THEN 'no_history'
                     WHEN transaction_date IS NULL THEN 'no_accepted_history'
                     WHEN member_id IS NULL THEN 'no_score_row'
                     WHEN is_ambiguous THEN 'ambiguous'
                     WHEN score IS NULL THEN 'null_score'
                     WHEN `limit` IS NULL OR postcode IS NULL THEN 'bad_profile'
                     WHEN lat IS NULL THEN 'unlocated' END AS reason"""
    return (
        geocode(cards, postcodes)
        .selectExpr("card_id", reason, "transactions")
        .where("reason IS NOT NULL")
    )


def find_unscored_cards(
    messages: DataFrame, profiles: DataFrame, members: DataFrame
) -> DataFrame:
    """Find cards that have parseable messages but no score in the lookup table."""
    card_stats = messages.groupBy("card_id").agg(
        *exprs(
            "count(*) AS messages",
            "sum(amount) AS total_amount",
            "min(seq) AS first_seq",
            "max(seq) AS last_seq",
        )
    )
    unscored = card_stats.join(
        profiles.where("score IS NOT NULL"), "card_id", "left_anti"
    )
    return unscored.join(_listed_cards(members), "card_id", "left").fillna(
        False, "listed"
    )


def find_holder_mismatches(transactions: DataFrame, members: DataFrame) -> DataFrame:
    """Find transactions whose ``member_id`` does not match any of the card's holders."""
    card_holders = (
        members.where("member_id IS NOT NULL").select("card_id", "member_id").distinct()
    )
    min_holder_ids = card_holders.groupBy("card_id").agg(
        *exprs("min(member_id) AS holder_id")
    )
    known_members = card_holders.selectExpr("member_id", "true AS is_known").distinct()
    unmatched = attach(
        transactions.where("member_id IS NOT NULL"),
        card_holders,
        "card_id",
        "member_id",
        how="left_anti",
    )
    return attach(
        attach(unmatched, min_holder_ids, "card_id", how="inner"),
        known_members,
        "member_id",
    ).selectExpr(
        "seq",
        "card_id",
        "amount",
        "member_id AS claimed_member_id",
        "holder_id",
        "is_known IS NOT NULL AS claimed_is_known",
    )


def find_faulty_terminals(decoded: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Find terminals that sent invalid messages, with a count per defect. A message can have multiple defects."""
    defect_conditions = {
        "bad_numbers": "error = 'bad_number'",
        "bad_times": "ts IS NULL",
        "missing_fields": "member_id IS NULL OR postcode IS NULL",
        "unknown_postcodes": "postcode IS NOT NULL AND lat IS NULL",
        "future_dated": "ts > arrival_ts",
    }
    count_conditions = {
        "messages": "true",
        "defective": " OR ".join(defect_conditions.values()),
        **defect_conditions,
    }
    return (
        geocode(decoded.where("pos_id IS NOT NULL"), postcodes)
        .groupBy("pos_id")
        .agg(
            *exprs(
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in count_conditions.items()
                )
            )
        )
        .where("defective > 0")
    )
