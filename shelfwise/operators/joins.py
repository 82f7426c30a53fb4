"""Joins against dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest optimizer size estimate (bytes) of a side that may be broadcast.
# Estimates of Parquet scans come from file sizes, so they bound what is read;
# a decoded table can be several times larger, hence the modest default.
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
BROADCAST_CONF = "shelfwise.broadcast.maxBytes"


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of a plan, or None when unavailable."""
    jdf = getattr(df, "_jdf", None)
    if jdf is None:
        return None
    return int(str(jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_BYTES


def maybe_broadcast(df: DataFrame) -> DataFrame:
    """Hint a broadcast only when the estimated size is under the limit.

    Above the limit the frame is returned unchanged, so the join falls back
    to a shuffle join, which adaptive execution may still convert at run
    time from measured sizes, and whose skewed partitions it can split.
    """
    size = estimated_bytes(df)
    if size is not None and size <= broadcast_limit(df):
        return F.broadcast(df)
    return df
