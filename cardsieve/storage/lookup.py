"""Lookup table with the published profile of every card that can be screened."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas
from cardsieve.operators.profiles import update_profile_positions
from cardsieve.storage.buckets import KeyFilter
from cardsieve.storage.tables import KeyedTable


class Lookup:
    """Combines ``profiles``, written by the batch jobs, with ``positions``, written by the screening job.

    The tables are separate so that publishing new profiles can never overwrite a card's latest position.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.profiles = KeyedTable(
            spark, f"{location}/profiles", schemas.PROFILE, ["card_id"], "card_id"
        )
        self.positions = KeyedTable(
            spark, f"{location}/positions", schemas.POSITION, ["card_id"], "card_id"
        )

    @property
    def is_published(self) -> bool:
        return self.profiles.version > 0

    def read(self, key_filter: KeyFilter | None = None) -> DataFrame:
        """Return the published profiles, optionally filtered by card, with their last accepted location and time."""
        return update_profile_positions(
            self.profiles.read(key_filter), self.positions.read(key_filter)
        )
