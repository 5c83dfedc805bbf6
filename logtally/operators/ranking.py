"""Per-group and global top-k.

Ranks come from ``row_number`` so exactly ``n`` rows survive per group even with ties, and a
total tie-break makes the answer deterministic. Filtering on the rank lets Spark insert a
partial ``WindowGroupLimit`` before the exchange, so each task ships at most ``n`` rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(by: str, descending: bool, tie_break: list[str]) -> list[Column]:
    first = F.col(by).desc() if descending else F.col(by).asc()
    return [first, *[F.col(c).asc() for c in tie_break]]


def top_n_per_group(
    df: DataFrame, group: list[str], by: str, tie_break: list[str], n: int = 3, out: str = "rn"
) -> DataFrame:
    """Rows with the ``n`` highest ``by`` per group, ties by ``tie_break`` ascending; adds INT ``out``."""
    window = Window.partitionBy(*group).orderBy(*_order(by, True, tie_break))
    return df.withColumn(out, F.row_number().over(window)).where(F.col(out) <= n)


def bottom_n_per_group(
    df: DataFrame, group: list[str], by: str, tie_break: list[str], n: int = 3, out: str = "rn"
) -> DataFrame:
    """Rows with the ``n`` lowest ``by`` per group, ties by ``tie_break`` ascending; rank 1 is the lowest."""
    window = Window.partitionBy(*group).orderBy(*_order(by, False, tie_break))
    return df.withColumn(out, F.row_number().over(window)).where(F.col(out) <= n)


def top_k(df: DataFrame, by: str, tie_break: list[str], k: int = 3, descending: bool = True) -> DataFrame:
    """The ``k`` first rows by ``by`` then ``tie_break``; planned as ``TakeOrderedAndProject``."""
    return df.orderBy(*_order(by, descending, tie_break)).limit(k)
