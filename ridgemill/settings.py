"""Tuning settings read from the session config. They affect how work is split, never results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Number of probe and gallery templates per matching tile.
TILE_PROBES = Setting("spark.ridgemill.tile.probes", 512)
TILE_GALLERY = Setting("spark.ridgemill.tile.gallery", 1024)

# Maximum edge or feature count for broadcasting a probe set.
BROADCAST_ROWS = Setting("spark.ridgemill.broadcast.rows", 500_000)

# Maximum measured size, in bytes, for broadcasting a lookup table.
BROADCAST_BYTES = Setting("spark.ridgemill.broadcast.bytes", 256 << 20)

# Skip hot key detection when either side of a join is at most this size: so few rows can't overload
# a task, and a lookup this small is broadcast. Keep it below spark.sql.autoBroadcastJoinThreshold.
SMALL_BYTES = Setting("spark.ridgemill.skew.smallBytes", 8 << 20)

# Number of small files a table may accumulate before a merge or the next micro-batch compacts them.
COMPACT_AFTER = Setting("spark.ridgemill.merge.compactAfter", 32)
