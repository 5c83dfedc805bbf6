"""Multi-key sorts with an explicit direction per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by(df: DataFrame, keys: list[tuple[str, str]], tie_break: list[str] | None = None) -> DataFrame:
    """Globally sort by ``[(column, "asc" | "desc"), ...]``, then ``tie_break`` ascending.

    NaN sorts above every number, as in Spark. The sort is a range-partitioned exchange
    followed by a per-partition sort, so it scales with the number of partitions.
    """
    order = []
    for name, direction in keys:
        if direction not in ("asc", "desc"):
            raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
        order.append(F.col(name).desc() if direction == "desc" else F.col(name).asc())
    order.extend(F.col(c).asc() for c in tie_break or [])
    return df.orderBy(*order)
