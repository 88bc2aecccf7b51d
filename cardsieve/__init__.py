"""Card-payment fraud screening on Spark: ledger, card profiles, live screening and analytics."""

import sys

from pyspark import cloudpickle

from cardsieve.policy import Policy

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Policy"]
