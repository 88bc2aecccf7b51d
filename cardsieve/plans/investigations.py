"""Jobs that analyse the ledger to support fraud investigations."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.analytics import card_history, hotspots, networks
from cardsieve.plans.ledger import get_current_ledger
from cardsieve.plans.registry import job
from cardsieve.sources.inputs import Inputs
from cardsieve.storage import scratch


@job
def travel_legs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute distance and elapsed time from the card's previous accepted transaction to detect impossible travel.

    One row per ledger row with an earlier accepted transaction. Distance and ``travel_ok`` are null if either
    postcode has no coordinates.
    """
    return card_history.compute_travel_legs(
        get_current_ledger(spark, data_dir, output_dir),
        Inputs(spark, data_dir).postcodes(),
    )


@job
def card_velocity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each card's rolling hourly and daily count and spend, and the time since its previous transaction.

    One row per ledger row. Windows include all transactions in the same second, and spend excludes refunds.
    """
    return card_history.compute_card_velocity(
        get_current_ledger(spark, data_dir, output_dir)
    )


@job
def fraud_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group a card's consecutive fraud into episodes, with their time span, loss and preceding accepted transaction.

    One row per episode, numbered per card. An episode ends at an accepted transaction or after more than a day
    without fraud.
    """
    return card_history.find_fraud_episodes(
        get_current_ledger(spark, data_dir, output_dir)
    )


@job
def double_charges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find likely duplicate charges: the same card, terminal and amount within two minutes.

    One row per accepted duplicate charge, with the timestamp of the preceding matching charge.
    """
    return card_history.find_duplicate_charges(
        get_current_ledger(spark, data_dir, output_dir)
    )


@job
def common_points_of_purchase(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find likely skimming locations: terminals that victims used shortly before their first fraud.

    One row per terminal at which two or more cards were accepted in the 30 days before their first fraud, with
    their share of all cards used at that terminal.
    """
    ledger = get_current_ledger(spark, data_dir, output_dir).select(
        "card_id", "ts", "pos_id", "status"
    )
    return networks.find_common_purchase_points(scratch.materialize(ledger))


@job
def fraud_hotspots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the fraud rate within 25 km of each postcode.

    One row per postcode with coordinates. The rate is null where the area has no transactions.
    """
    return hotspots.find_fraud_hotspots(
        get_current_ledger(spark, data_dir, output_dir),
        Inputs(spark, data_dir).postcodes(),
    )


@job
def fraud_rings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find fraud rings: connected components of defrauded cards linked by the terminals where the fraud occurred.

    One row per card with fraud at a known terminal. A ring is identified by its minimum card ID and may contain
    a single card.
    """
    return networks.find_fraud_rings(get_current_ledger(spark, data_dir, output_dir))


@job
def fraud_risk_propagation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate risk from defrauded cards through shared terminals to rank likely future victims.

    One row per card that used a terminal. Each defrauded card seeds one unit of ``risk``, which is propagated
    for twenty iterations.
    """
    return networks.propagate_risk(get_current_ledger(spark, data_dir, output_dir))


@job
def similar_victim_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find pairs of cards defrauded at similar sets of terminals, which suggests a common attacker.

    One row per pair of cards with at least three fraud terminals each and a Jaccard similarity of at least 0.5.
    The search is exact, so every qualifying pair is returned.
    """
    return networks.find_similar_victims(
        get_current_ledger(spark, data_dir, output_dir)
    )
