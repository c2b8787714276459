"""Join helpers: broadcast only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS_CONF = "tillstar.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else as is.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out large; beyond the bound the join falls back to a shuffle
    join, where adaptive execution splits skewed keys.
    """
    limit = broadcast_limit(df) if max_rows is None else max_rows
    rows = df.limit(limit + 1).count()
    return F.broadcast(df) if rows <= limit else df


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` has at most the broadcast row bound (counting at most bound + 1 rows)."""
    limit = broadcast_limit(df) if max_rows is None else max_rows
    return df.limit(limit + 1).count() <= limit
