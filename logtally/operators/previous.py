"""Looking back in time: the latest earlier value within a key, however many rows the key has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, keys: list[str], slot: Column, order: list[str], value: str, out: str) -> DataFrame:
    """``rows`` with ``out``: the last ``value`` that is not null among the key's earlier rows, else null.

    Rows of a key are ordered by ``order``. ``slot`` cuts that order into stretches, for example
    days; only one stretch of a key is sorted at a time, and what came before it is passed on as a single row. So a
    key that holds a large part of all rows is spread over many tasks. Key columns must not be null.
    """
    rows = rows.withColumn("_slot", slot)
    has_value = F.when(F.col(value).isNotNull(), F.struct(*order))
    ends = rows.groupBy(*keys, "_slot").agg(F.max_by(value, has_value).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(*keys, "_slot", F.last("_end", ignorenulls=True).over(earlier).alias("_earlier"))
    inside = Window.partitionBy(*keys, "_slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.join(ends, [*keys, "_slot"]).withColumn("_inside", F.last(value, ignorenulls=True).over(inside))
    return found.withColumn(out, F.coalesce("_inside", "_earlier")).drop("_slot", "_inside", "_earlier")
