"""Fraud analytics on the bipartite graph of cards and terminals."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from cardsieve.functions import exprs
from cardsieve.functions.numbers import double
from cardsieve.functions.rules import IS_ACCEPTED, IS_FRAUD
from cardsieve.functions.times import DAY
from cardsieve.operators.components import find_connected_components
from cardsieve.operators.relational import attach
from cardsieve.operators.timeline import ROWS_THROUGH_CURRENT, Timeline, slice_rows
from cardsieve.session import estimate_task_count
from cardsieve.storage import scratch

_IS_FRAUD_AT_TERMINAL = f"{IS_FRAUD} AND pos_id IS NOT NULL"


def find_common_purchase_points(
    ledger: DataFrame, exposure_days: int = 30, min_victims: int = 2
) -> DataFrame:
    """Find terminals in a stored ledger that multiple cards used in the ``exposure_days`` before their first fraud."""
    first_fraud = (
        ledger.where(IS_FRAUD).groupBy("card_id").agg(*exprs("min(ts) AS onset"))
    )
    exposure_ts = f"if(unix_seconds(onset) - unix_seconds(ts) BETWEEN 1 AND {exposure_days * DAY}, ts, NULL)"
    terminal_cards = (
        attach(
            ledger.where(f"{IS_ACCEPTED} AND pos_id IS NOT NULL"),
            first_fraud,
            "card_id",
        )
        .groupBy("pos_id", "card_id")
        .agg(
            *exprs(
                f"min({exposure_ts}) AS first_exposure",
                f"max({exposure_ts}) AS last_exposure",
            )
        )
    )
    terminal_stats = terminal_cards.groupBy("pos_id").agg(
        *exprs(
            "count(*) AS visitors",
            "count(first_exposure) AS victims",
            "count(first_exposure) / count(*) AS victim_share",
            "min(first_exposure) AS first_exposure",
            "max(last_exposure) AS last_exposure",
        )
    )
    return terminal_stats.where(f"victims >= {min_victims}")


def find_fraud_rings(ledger: DataFrame) -> DataFrame:
    """Return each defrauded card with totals for its ring, the connected component linked by shared fraud terminals."""
    edges = (
        ledger.where(_IS_FRAUD_AT_TERMINAL)
        .groupBy("card_id", "pos_id")
        .agg(*exprs("sum(amount) AS amount"))
    )
    edges = scratch.materialize(edges)
    # Represent each terminal by its minimum card ID, so that connecting its cards takes only one edge per card.
    anchors = edges.groupBy("pos_id").agg(*exprs("min(card_id) AS anchor"))
    anchor_edges = attach(edges, anchors, "pos_id")
    components = find_connected_components(
        anchor_edges.selectExpr("card_id AS high", "anchor AS low")
    )
    cards = (
        anchor_edges.groupBy("card_id")
        .agg(*exprs("count_if(card_id = anchor) AS terminals", "sum(amount) AS amount"))
        .join(components.selectExpr("node AS card_id", "root"), "card_id", "left")
        .selectExpr("*", "coalesce(root, card_id) AS ring_id")
    )
    cards = scratch.materialize(cards)
    ring_totals = cards.groupBy("ring_id").agg(
        *exprs(
            "count(*) AS ring_cards",
            "sum(terminals) AS ring_terminals",
            "sum(amount) AS ring_amount",
        )
    )
    return attach(cards, ring_totals, "ring_id").select("card_id", *ring_totals.columns)


def propagate_risk(
    ledger: DataFrame, num_iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute personalised PageRank for cards over ``2 * num_iterations`` steps, seeded by the defrauded cards.

    The graph is bipartite, so card scores after an even number of steps depend only on terminal scores after an
    odd number, and each step needs to update only one side.
    The edges are partitioned once per direction, so each step shuffles only the scores.
    """
    card_terminals = ledger.groupBy("card_id", "pos_id").agg(
        *exprs(f"count_if({IS_FRAUD}) > 0 AS has_fraud")
    )
    card_terminals = scratch.materialize(card_terminals)
    cards = card_terminals.groupBy("card_id").agg(
        *exprs("count(pos_id) AS terminals", "bool_or(has_fraud) AS is_source")
    )
    terminals = card_terminals.groupBy("pos_id").agg(*exprs("count(*) AS cards"))
    edges = attach(
        attach(card_terminals.where("pos_id IS NOT NULL"), cards, "card_id"),
        terminals,
        "pos_id",
    )
    edges = scratch.materialize(edges.drop("has_fraud"))

    damped_sum = f"{double(damping)} * sum(share)"
    risks = cards.where("terminals > 0").selectExpr("*", "double(is_source) AS risk")
    with _risk_distributor(
        edges, "card_id", "terminals"
    ) as send_from_cards, _risk_distributor(
        edges, "pos_id", "cards"
    ) as send_from_terminals:
        for _ in range(num_iterations):
            terminal_risks = (
                send_from_cards(risks)
                .groupBy("pos_id", "cards")
                .agg(*exprs(f"{damped_sum} AS risk"))
            )
            contributions = send_from_terminals(terminal_risks).groupBy(cards.columns)
            risks = contributions.agg(
                *exprs(
                    f"{damped_sum} + {double(1 - damping)} * double(is_source) AS risk"
                )
            )
            risks = scratch.materialize(risks)
    return risks.drop("terminals")


@contextmanager
def _risk_distributor(
    edges: DataFrame, node: str, degree: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that splits each node's ``risk`` evenly over its edges. Nodes are salted by degree to limit skew."""
    edge_count = edges.count()
    rows_per_slice = slice_rows(edges.sparkSession, edge_count)
    max_salt = f"{degree} DIV {rows_per_slice}"
    salted_edges = (
        edges.selectExpr(
            "*", f"pmod(xxhash64(card_id, pos_id), 1 + {max_salt}) AS salt"
        )
        .repartition(
            estimate_task_count(edges.sparkSession, edge_count, rows_per_slice),
            node,
            "salt",
        )
        .sortWithinPartitions(node, "salt")
        .persist()
    )

    def distribute_risk(risks: DataFrame) -> DataFrame:
        contributions = risks.selectExpr(
            node,
            f"risk / {degree} AS share",
            f"explode(sequence(0L, {max_salt})) AS salt",
        )
        return salted_edges.join(contributions.hint("merge"), [node, "salt"])

    try:
        yield distribute_risk
    finally:
        salted_edges.unpersist()


def find_similar_victims(ledger: DataFrame, min_terminals: int = 3) -> DataFrame:
    """Find all pairs of cards whose sets of fraud terminals have a Jaccard similarity of at least 0.5.

    Identical sets are deduplicated before the similarity join, using two sums of terminal hashes as a fingerprint.
    Only the matching set pairs are then expanded into card pairs.
    """
    card_terminals = scratch.materialize(
        ledger.where(_IS_FRAUD_AT_TERMINAL).select("card_id", "pos_id").distinct()
    )
    hash_sums = ", ".join(
        f"sum(CAST(xxhash64(pos_id, {seed}) AS DECIMAL(28)))" for seed in range(2)
    )
    cards = card_terminals.groupBy("card_id").agg(
        *exprs("count(*) AS size", f"array({hash_sums}) AS content")
    )
    cards = cards.where(f"size >= {min_terminals}")
    distinct_sets = cards.groupBy("content").agg(*exprs("min(card_id) AS set_id"))
    cards = scratch.materialize(attach(cards, distinct_sets, "content").drop("content"))

    set_sizes = cards.where("card_id = set_id").select("card_id", "size")
    pairs = _set_similarity_join(card_terminals, set_sizes).union(
        set_sizes.selectExpr("card_id", "card_id AS other_id", "2 * size", "size")
    )
    pairs = pairs.toDF("set_a", "set_b", "sizes", "shared_terminals")
    for side in "ab":
        set_cards = cards.selectExpr(f"set_id AS set_{side}", f"card_id AS {side}")
        pairs = attach(pairs, set_cards, f"set_{side}", how="inner")
    return pairs.where("set_a <> set_b OR a < b").selectExpr(
        "least(a, b) AS card_a",
        "greatest(a, b) AS card_b",
        "shared_terminals",
        "shared_terminals / (sizes - shared_terminals) AS jaccard",
    )


def _set_similarity_join(card_terminals: DataFrame, set_sizes: DataFrame) -> DataFrame:
    """Return card pairs from ``set_sizes`` with Jaccard similarity >= 0.5, with their summed sizes and overlap count.

    This is an exact prefix-filter join (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
    2008). With each set sorted by ascending terminal frequency, two similar sets must share a terminal in their
    prefixes, so a high-frequency terminal generates candidates only for cards with few rarer terminals.
    """
    frequencies = card_terminals.groupBy("pos_id").agg(*exprs("count(*) AS commonness"))
    card_terminals = attach(
        attach(card_terminals, set_sizes, "card_id", how="inner"), frequencies, "pos_id"
    )
    ordered = Timeline.store(card_terminals, ["card_id"], "commonness", "pos_id")
    card_terminals = ordered.result()
    # Positional filter: the number of terminals from the matched position onward, inclusive, bounds the overlap.
    ordered = ordered.running(ROWS_THROUGH_CURRENT, place=("sum", "1")).select(
        "*", "size - place + 1 AS rest"
    )

    def select_prefix(alias: str, prefix_condition: str) -> DataFrame:
        prefix = ordered.result().where(f"commonness >= 2 AND {prefix_condition}")
        return prefix.selectExpr(
            "pos_id", f"struct(size, card_id) AS {alias}", f"rest AS {alias}_rest"
        )

    # Jaccard similarity >= 0.5 requires an overlap of at least one third of the summed set sizes.
    candidates = (
        attach(
            select_prefix("large", "2 * rest >= size"),
            select_prefix("small", "3 * rest >= 2 * size"),
            "pos_id",
            how="inner",
        )
        .where(
            "small < large AND 3 * least(small_rest, large_rest) >= small.size + large.size"
        )
        .selectExpr(
            "small.card_id AS card_id",
            "large.card_id AS other_id",
            "small.size + large.size AS sizes",
        )
        .distinct()
    )
    candidate_terminals = attach(
        candidates, card_terminals.select("card_id", "pos_id"), "card_id", how="inner"
    )
    other_terminals = card_terminals.selectExpr("card_id AS other_id", "pos_id")
    return (
        attach(
            candidate_terminals, other_terminals, "other_id", "pos_id", how="left_semi"
        )
        .groupBy("card_id", "other_id", "sizes")
        .agg(*exprs("count(*) AS shared_terminals"))
        .where("3 * shared_terminals >= sizes")
    )
