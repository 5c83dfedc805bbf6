"""Counting and nesting by keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, out: str = "cnt", colocate: list[str] | None = None) -> DataFrame:
    """One row per distinct key combination with its row count as BIGINT ``out``.

    Spark combines counts map-side before the shuffle, so a hot key costs one partial count
    per task rather than one shuffled row per occurrence. ``colocate`` first hash-partitions
    the raw rows by a prefix of the keys so that a later step grouped by that prefix needs no
    second exchange; it shuffles raw rows instead of partial counts, so it only pays off when
    the keys have few repeats, and every row of a hot prefix lands in one task (adaptive
    execution does not split a repartition by key). Leave it off for skewed data.
    """
    if colocate:
        df = df.repartition(*colocate)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def nest_by(df: DataFrame, keys: list[str], cols: list[str], order: list[str], out: str = "items") -> DataFrame:
    """One row per key with ``out``, an array of ``struct(cols)`` ordered by the ``order`` columns.

    The ``order`` columns are placed first in a sort struct and removed after sorting. Apply it
    after a per-group limit (for example :func:`~logtally.operators.ranking.top_n_per_group`)
    so that every list stays bounded.
    """
    sort_key = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in cols])
    items = F.sort_array(F.collect_list(sort_key))
    return df.groupBy(*keys).agg(
        F.transform(items, lambda e: F.struct(*[e[c].alias(c) for c in cols])).alias(out)
    )
