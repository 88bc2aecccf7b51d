"""Fit a per-card spending limit that covers a target fraction of the card's genuine purchases.

Log amounts are modelled per card, with mean and variance shrunk toward the pooled estimates. Cards with less
history are shrunk more. The number of predictive standard deviations between the mean and the limit is calibrated
on leave-one-out residuals, so no tail distribution is assumed.
"""

from datetime import date

from pyspark.sql import DataFrame

from cardsieve.functions import exprs
from cardsieve.functions.numbers import double
from cardsieve.functions.rules import IS_ACCEPTED
from cardsieve.functions.times import start_of_day
from cardsieve.operators.relational import attach
from cardsieve.storage import scratch

# Weight of the pooled variance prior, as an equivalent number of the card's own purchases.
_PRIOR_PURCHASES = 8
_MIN_VARIANCE = 1e-4
_MIN_LIMIT = 0.01


def fit_limits(ledger: DataFrame, before: date, coverage: float = 0.95) -> DataFrame:
    """Fit one limit per card on accepted rows dated before ``before``. Refunds count as rows and pass any limit."""
    training = ledger.where(f"{IS_ACCEPTED} AND ts < {start_of_day(before)}")
    training = scratch.materialize(
        training.selectExpr("card_id", "if(amount > 0, log1p(amount), NULL) AS level")
    )
    card_stats, pooled = scratch.materialize_with_metrics(
        training.groupBy("card_id").agg(
            *exprs(
                "count(*) AS training_rows",
                "count(level) AS n",
                "coalesce(sum(level), 0) AS levels",
                "coalesce(sum(level * level), 0) AS squares",
            )
        ),
        "coalesce(avg(try_divide(levels, n)), 0) AS mean",
        f"greatest(var_pop(try_divide(levels, n)), {_MIN_VARIANCE}D) AS between_cards",
        "try_divide(sum(squares - try_divide(levels * levels, n)), sum(greatest(n - 1, 0))) AS within_card",
    )
    within_var = max(
        (
            pooled["between_cards"]
            if pooled["within_card"] is None
            else pooled["within_card"]
        ),
        _MIN_VARIANCE,
    )
    prior_weight = double(within_var / pooled["between_cards"])

    def predict(n: str, log_sum: str, log_sum_sq: str) -> tuple[str, str]:
        """Return SQL for the predictive mean and standard deviation of a card's log amount, given sample moments."""
        sq_dev = f"abs({log_sum_sq} - {log_sum} * {log_sum} / greatest({n}, 1))"
        variance = f"({sq_dev} + {double(_PRIOR_PURCHASES * within_var)}) / (greatest({n} - 1, 0) + {_PRIOR_PURCHASES})"
        mean = f"({log_sum} + {prior_weight} * {double(pooled['mean'])}) / ({n} + {prior_weight})"
        return mean, f"sqrt({variance} * (1 + 1 / ({n} + {prior_weight})))"

    mean, stddev = predict("(n - 1)", "(levels - level)", "(squares - level * level)")
    residual = f"coalesce((level - {mean}) / {stddev}, double('-inf'))"
    quantile = f"greatest(approx_percentile({residual}, {double(coverage)}), 0)"
    (sigmas,) = attach(training, card_stats, "card_id").selectExpr(quantile).first()
    mean, stddev = predict("n", "levels", "squares")
    log_limit = f"{mean} + {double(sigmas)} * {stddev}"
    # The limit is an exclusive bound, so add a small margin for cards that always spend the same amount.
    return card_stats.selectExpr(
        "card_id",
        "training_rows",
        f"expm1(least({log_limit}, 700)) + {_MIN_LIMIT}D AS learned_limit",
    )
