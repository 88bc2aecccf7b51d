"""Garbage collection of parts and commits that a table no longer needs.

Only paths written by the current process are deleted. Obsolete paths from earlier runs are never listed or read again;
``Table.free`` reports them so they can be expired with the storage system's own tools.
"""

import time
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import SparkSession

from cardsieve.storage import files

RETAIN_SETTING = "spark.cardsieve.retainSeconds"
_RETAIN_SECONDS = 6 * 3600

# Directory -> path created by this process -> time it became unused (None while in use).
_tracked_paths: dict[str, dict[str, float | None]] = defaultdict(dict)


def track_path(folder: str, path: str) -> None:
    _tracked_paths[folder][path] = None


def delete_expired_paths(
    spark: SparkSession,
    folder: str,
    active_paths: Collection[str],
    after_seconds: float | None = None,
) -> None:
    """Delete tracked paths unused for at least ``after_seconds``. The default gives running queries time to finish."""
    if after_seconds is None:
        after_seconds = float(spark.conf.get(RETAIN_SETTING, str(_RETAIN_SECONDS)))
    unused_since = _tracked_paths[folder]
    now = time.monotonic()
    for path in unused_since.keys() - active_paths:
        unused_since[path] = unused_since[path] or now
        if now - unused_since[path] >= after_seconds:
            fs, hadoop_path = files.resolve_path(spark, path)
            fs.delete(hadoop_path, True)
            del unused_since[path]
