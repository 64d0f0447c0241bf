"""Spark session settings used by the jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting in the Spark session configuration."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's current value, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)
"""Spark's shuffle partition count, which also caps the number of salts per hot key."""

MIN_HOT_KEY_ROWS = IntSetting("spark.tallyhouse.minHotKeyRows", 20_000)
"""Minimum row count for a hot key. Smaller groups are processed by a single task.

Samples are just large enough to detect groups that reach this threshold.
"""

MAX_BROADCAST_KEYS = IntSetting("spark.tallyhouse.maxBroadcastKeys", 1_000_000)
"""Maximum number of keys in a table for which a broadcast is forced."""
