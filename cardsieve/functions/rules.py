"""SQL expressions for the fraud screening rules and the upper control limit (UCL)."""

from cardsieve.functions.numbers import double, truncate_to_bigint
from cardsieve.policy import Policy

# Only the exact label counts as fraud. Any other text is accepted, and a null status is neither.
IS_FRAUD = "status = 'FRAUD'"
IS_ACCEPTED = "status <> 'FRAUD'"
IS_GENUINE = "status = 'GENUINE'"
IS_LABELLED = "status IN ('GENUINE', 'FRAUD')"

# A limit is rounded to this many decimals before it is truncated, so that 19.9999999999 counts as 20.
LIMIT_DECIMALS = 6


def control_limit(mean: str, stddev: str, sigmas: float) -> str:
    return f"({mean} + {double(sigmas)} * {stddev})"


def spending_limit(ucl: str) -> str:
    """Convert the upper control limit to an integer spending limit, returning null on 64-bit overflow."""
    return truncate_to_bigint(f"round({ucl}, {LIMIT_DECIMALS})")


def score_ok(score: str, policy: Policy) -> str:
    return f"({score} > {policy.score_floor})"


def allowance_km(elapsed_seconds: str, policy: Policy) -> str:
    """Return the maximum travel distance in whole kilometres; zero or negative for an out-of-order transaction."""
    return f"({elapsed_seconds} DIV {policy.seconds_per_km})"


def verdict(pass_condition: str) -> str:
    return f"if({pass_condition}, 'GENUINE', 'FRAUD')"
