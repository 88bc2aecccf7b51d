"""Logistic regression on the margins of the three rules, turning pass/fail results into a continuous risk score."""

from pyspark.sql import DataFrame

from cardsieve.functions import rules
from cardsieve.models import logistic
from cardsieve.operators.relational import create_literal_df
from cardsieve.policy import DEFAULT_POLICY, Policy
from cardsieve.storage import scratch
from cardsieve.storage.warehouse import Warehouse

_TABLE = "models/rule_weights"
_SCHEMA = "term string, weight double, training_rows bigint"


def _rule_margins(policy: Policy) -> dict[str, str]:
    """Return SQL for each rule's margin from its threshold. A late transaction's negative allowance is clamped to 0."""
    return {
        "amount": "ln((1 + abs(amount)) / (1 + abs(double(`limit`))))",
        "score": f"double(NOT {rules.score_ok('score', policy)})",
        "travel": "ln((1 + distance_km) / (1 + greatest(allowance_km, 0)))",
    }


def fit(evidence: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Fit the rule weights by minimizing the total log loss plus half the squared weights.

    Returns one row per term, or an empty DataFrame if either class is absent.
    """
    terms = _rule_margins(policy)
    valid_df = evidence.where(
        "`limit` IS NOT NULL AND distance_km IS NOT NULL AND score IS NOT NULL"
    )
    columns = (
        f"double({rules.IS_FRAUD}) AS label",
        *(f"{expr} AS {term}_term" for term, expr in terms.items()),
    )
    examples_df = scratch.materialize(valid_df.selectExpr(*columns))
    row_count, fraud_count = examples_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    weights = (
        logistic.fit(examples_df, examples_df.columns[1:], fraud_count / row_count)
        if 0 < fraud_count < row_count
        else []
    )
    rows = [
        (term, weight, row_count)
        for term, weight in zip(["intercept", *terms], weights)
    ]
    return create_literal_df(evidence.sparkSession, _SCHEMA, rows)


def save(warehouse: Warehouse, weights: DataFrame) -> DataFrame:
    return warehouse.save(_TABLE, weights)


def load(warehouse: Warehouse) -> dict[str, float]:
    return {
        row.term: row.weight
        for row in warehouse.table(_TABLE, _SCHEMA).read().collect()
    }


def probability(weights: dict[str, float], policy: Policy = DEFAULT_POLICY) -> str:
    """Return a SQL expression for an evaluated transaction's fraud probability, null if there are no weights."""
    if not weights:
        return "double(NULL)"
    terms = _rule_margins(policy)
    log_odds = logistic.log_odds(
        [weights[term] for term in ("intercept", *terms)], list(terms.values())
    )
    return f"1 / (1 + exp(-({log_odds})))"
