"""Exact top-k within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_col``.

    Every task keeps only its own first ``k`` rows of a group before the
    shuffle. ``order`` must be total (end with unique columns) for the result
    to be fixed.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)
