"""L2-regularized logistic regression for a small number of features, fitted with Newton's method.

Each iteration computes the loss, gradient and Hessian in one Spark aggregation. With so few features, this converges
to machine precision in well under ten passes, whereas MLlib's L-BFGS needs dozens to get close.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from cardsieve.functions.numbers import double

_MAX_ITERATIONS = 100
# Convergence is quadratic, so after a step this small the error is of the order of its square.
_CONVERGENCE_TOLERANCE = 1e-6


def log_odds(weights: Sequence[float], terms: Sequence[str]) -> str:
    """Return the model's log-odds as a SQL expression. The first weight is the intercept."""
    return " + ".join(
        f"{double(weight)} * {term}"
        for weight, term in zip(weights, ["1", *terms], strict=True)
    )


def fit(
    examples_df: DataFrame, terms: Sequence[str], positive_rate: float
) -> np.ndarray:
    """Fit the intercept and weights by minimizing the total log loss on ``label`` plus half the squared weights."""
    features = ["1", *terms]
    num_weights = len(features)
    penalty = np.diag([0.0] + [1.0] * len(terms))
    agg_exprs = [
        "sum(greatest(odds, 0) + log1p(exp(-abs(odds))) - label * odds)",
        *(f"sum((chance - label) * {feature})" for feature in features),
        *(
            f"sum(chance * (1 - chance) * {a} * {b})"
            for a, b in combinations_with_replacement(features, 2)
        ),
    ]
    weights = np.array(
        [np.log(positive_rate / (1 - positive_rate))] + [0.0] * len(terms)
    )
    step, best_loss = np.zeros(num_weights), np.inf
    for _ in range(_MAX_ITERATIONS):
        trial_weights = weights - step
        predictions_df = examples_df.selectExpr(
            "*",
            f"{log_odds(trial_weights, terms)} AS odds",
            "1 / (1 + exp(-odds)) AS chance",
        )
        loss, *derivatives = predictions_df.selectExpr(*agg_exprs).first()
        loss += trial_weights @ penalty @ trial_weights / 2
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            continue
        hessian = np.zeros((num_weights, num_weights))
        hessian[np.triu_indices(num_weights)] = derivatives[num_weights:]
        weights, best_loss = trial_weights, loss
        step = np.linalg.solve(
            hessian + np.triu(hessian, 1).T + penalty,
            derivatives[:num_weights] + penalty @ weights,
        )
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return weights - step
    raise ArithmeticError(
        f"the regression did not converge in {_MAX_ITERATIONS} passes"
    )
