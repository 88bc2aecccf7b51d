"""Thresholds for the three screening rules."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Screening thresholds. A transaction is genuine if it passes the amount, credit score and travel speed checks.

    Attributes:
        recent: number of a card's latest accepted transactions used to compute its limit.
        sigmas: number of population standard deviations added to their mean amount to get the limit.
        score_floor: exclusive lower bound on the cardholder's credit score.
        seconds_per_km: minimum travel time per kilometre from the last accepted location; 4 equals 900 km/h.
    """

    recent: int = 10
    sigmas: float = 3
    score_floor: int = 200
    seconds_per_km: int = 4

    def __post_init__(self) -> None:
        if self.recent < 1 or self.seconds_per_km < 1:
            raise ValueError("recent and seconds_per_km must be at least 1")


DEFAULT_POLICY = Policy()
