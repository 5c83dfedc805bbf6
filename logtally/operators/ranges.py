"""Point-in-range matching as equi-joins.

Spark plans ``point BETWEEN lo AND hi`` as a nested-loop join, which is quadratic. These
operators turn it into hash or sort-merge joins with a bucketing scheme by *level*:

* A range ``[lo, hi]`` gets the level ``L``: the bit length of ``hi - lo`` rounded up to a
  multiple of ``LEVEL_STEP`` (at most 63), so the range covers at most two buckets
  ``lo >> L`` and ``hi >> L`` of size ``2**L``.
* A point probes the bucket ``p >> L`` at every level present among the ranges, and the
  ``BETWEEN`` test runs as a residual on the few candidates there.

Every range expands to one or two rows whatever its width. A range at level ``L`` is wider
than ``2**(L - LEVEL_STEP)``, so for disjoint ranges a point meets at most
``2**LEVEL_STEP + 1`` candidates per level and no bucket grows with the data. The distinct
levels (at most 17 with 4-bit steps, usually a handful) are the only thing collected to
the driver.

Ranges are inclusive at both ends; ranges with ``lo > hi`` or a NULL bound match nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtally import UNKNOWN_PROVINCE

# Largest number of expanded range rows that is broadcast to every executor. Beyond it the
# joins shuffle both sides instead.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000

# Levels are multiples of this many bits. A coarser step means fewer levels to probe and at
# most 2**LEVEL_STEP + 1 disjoint candidates per probe.
LEVEL_STEP = 4


def range_level(lo: Column, hi: Column, step: int = LEVEL_STEP) -> Column:
    """Bit length of ``hi - lo`` rounded up to a multiple of ``step`` (0 for a single number).

    The level is at most 63; a width that overflows a long gets 63.
    """
    width = F.try_subtract(hi, lo)
    bits = F.length(F.bin(width))
    rounded = F.least(F.ceil(bits / F.lit(step)) * F.lit(step), F.lit(63))
    return F.when(width.isNull(), F.lit(63)).when(width == 0, F.lit(0)).otherwise(rounded).cast("int")


def _shift(column: str, level: str) -> Column:
    """``column >> level`` where the shift amount is itself a column."""
    return F.expr(f"shiftright(`{column}`, `{level}`)")


def _bucket_key(bucket: Column, level: Column) -> Column:
    """One number for a bucket and its level, which Spark joins faster than two columns.

    The level takes the low six bits. Buckets that are 2**58 apart share a number, so joins
    test the range as well.
    """
    return F.shiftleft(bucket, 6).bitwiseOR(level.cast("bigint"))


def expand_ranges(ranges: DataFrame, lo: str, hi: str) -> DataFrame:
    """One row per (range, bucket) with the column ``_bucket_key`` added."""
    lo_c, hi_c = F.col(lo), F.col(hi)
    usable = ranges.where(lo_c.isNotNull() & hi_c.isNotNull() & (lo_c <= hi_c))
    with_level = usable.withColumn("_level", range_level(lo_c, hi_c))
    buckets = with_level.withColumn("_bucket", F.explode(F.sequence(_shift(lo, "_level"), _shift(hi, "_level"))))
    key = _bucket_key(F.col("_bucket").cast("bigint"), F.col("_level"))
    return buckets.withColumn("_bucket_key", key).drop("_level", "_bucket")


@dataclass(frozen=True)
class RangeProfile:
    """What the planner needs to know about a set of ranges before joining points to it."""

    levels: tuple[int, ...]
    expanded_rows: int

    def broadcastable(self, max_rows: int) -> bool:
        return self.expanded_rows <= max_rows


def profile_ranges(ranges: DataFrame, lo: str, hi: str) -> RangeProfile:
    """Distinct levels and expanded row count, in one small aggregate over the ranges."""
    lo_c, hi_c = F.col(lo), F.col(hi)
    row = (
        ranges.where(lo_c.isNotNull() & hi_c.isNotNull() & (lo_c <= hi_c))
        .select(lo, hi, range_level(lo_c, hi_c).alias("_level"))
        .select("_level", (_shift(hi, "_level") - _shift(lo, "_level") + 1).alias("_buckets"))
        .agg(F.sort_array(F.collect_set("_level")).alias("levels"), F.sum("_buckets").alias("rows"))
        .first()
    )
    levels = tuple(int(v) for v in (row["levels"] or []))
    return RangeProfile(levels=levels, expanded_rows=int(row["rows"] or 0))


def _probe_key(point: Column, level: int) -> Column:
    """Key of the bucket that holds a point at one level."""
    return _bucket_key(F.shiftright(point.cast("bigint"), level), F.lit(level))


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    point: str,
    lo: str,
    hi: str,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    profile: RangeProfile | None = None,
) -> DataFrame:
    """Inner join of each point row with every range holding it (``lo <= point <= hi``).

    Points outside every range disappear; a point inside k ranges gives k rows. Output: all
    point columns and all range columns (names must not collide).
    """
    profile = profile or profile_ranges(ranges, lo, hi)
    if not profile.levels:
        schema = StructType(points.schema.fields + ranges.schema.fields)
        return points.sparkSession.createDataFrame([], schema)
    if profile.broadcastable(max_broadcast_rows):
        return _bucket_join(points, F.broadcast(expand_ranges(ranges, lo, hi)), point, lo, hi, profile)
    # Only distinct points are multiplied by the levels and shuffled to their buckets.
    keys = points.select(F.col(point).alias("_point")).where(F.col("_point").isNotNull()).distinct()
    matched = _bucket_join(keys, expand_ranges(ranges, lo, hi), "_point", lo, hi, profile)
    return points.join(matched, F.col(point) == F.col("_point")).drop("_point")


def _bucket_join(points: DataFrame, expanded: DataFrame, point: str, lo: str, hi: str, profile: RangeProfile) -> DataFrame:
    keys = F.array(*[_probe_key(F.col(point), level) for level in profile.levels])
    probes = points.withColumn("_probe", F.explode(keys))
    cond = (F.col("_probe") == F.col("_bucket_key")) & F.col(point).between(F.col(lo), F.col(hi))
    return probes.join(expanded, cond, "inner").drop("_probe", "_bucket_key")


def range_lookup(
    points: DataFrame,
    ranges: DataFrame,
    point: str,
    lo: str,
    hi: str,
    label: str,
    out: str | None = None,
    default: str | None = UNKNOWN_PROVINCE,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    profile: RangeProfile | None = None,
    streaming: bool = False,
) -> DataFrame:
    """Add ``out`` (default: ``label``): the label of the range holding each point, or ``default``.

    Every input row comes out exactly once, so the ranges must be disjoint; check them with
    :func:`assert_disjoint` first. A NULL point gets ``default``.

    Small range sets are broadcast once and probed with one left hash join per level, all in
    the same stage as the scan: the points are never shuffled. Large range sets are joined to the
    distinct points with a shuffle and the labels joined back on the point value. Points of a
    stream (``streaming``) cannot be reduced to distinct ones first, so for them large range
    sets are joined level by level with a shuffle.
    """
    out = out or label
    profile = profile or profile_ranges(ranges, lo, hi)
    if not profile.levels:
        return points.withColumn(out, F.lit(default).cast(ranges.schema[label].dataType))
    small = profile.broadcastable(max_broadcast_rows)
    if small or streaming:
        return _lookup_by_level(points, ranges, point, lo, hi, label, out, default, profile, small)
    return _lookup_shuffled(points, ranges, point, lo, hi, label, out, default, profile, max_broadcast_rows)


def _lookup_by_level(points, ranges, point, lo, hi, label, out, default, profile, small) -> DataFrame:
    # Every level probes an identical broadcast table keyed by bucket and level. Spark
    # sees that the plans are equal, ships the rules once and reuses that exchange for all the
    # per-level left joins; building a fresh frame per level keeps each join a plain one.
    def shared() -> DataFrame:
        expanded = expand_ranges(ranges.select(lo, hi, label), lo, hi).select(
            "_bucket_key",
            F.struct(F.col(lo).alias("lo"), F.col(hi).alias("hi"), F.col(label).alias("label")).alias("_rule"),
        )
        return F.broadcast(expanded) if small else expanded

    result = points
    found = []
    for level in profile.levels:
        side = shared()
        cond = (_probe_key(F.col(point), level) == side["_bucket_key"]) & F.col(point).between(side["_rule.lo"], side["_rule.hi"])
        name = f"_label_l{level}"
        kept = [result[c] for c in result.columns]
        result = result.join(side, cond, "left").select(*kept, side["_rule.label"].alias(name))
        found.append(name)
    labelled = _or_default([F.col(n) for n in found], default)
    return result.withColumn(out, labelled).drop(*found)


def _lookup_shuffled(points, ranges, point, lo, hi, label, out, default, profile, max_rows) -> DataFrame:
    keys = points.select(F.col(point).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    matched = range_join(
        keys, ranges.select(lo, hi, label), "_key", lo, hi, max_broadcast_rows=max_rows, profile=profile
    ).select("_key", F.col(label).alias("_label"))
    joined = points.join(matched, F.col(point) == F.col("_key"), "left")
    return joined.withColumn(out, _or_default([F.col("_label")], default)).drop("_key", "_label")


def _or_default(labels: list[Column], default: str | None) -> Column:
    """The first label that is not null; labels of any type can be looked up without a default."""
    return F.coalesce(*labels, *([] if default is None else [F.lit(default)]))


# Buckets that sorted values are spread over by with_successor.
SUCCESSOR_BUCKETS = 4096


def with_successor(values: DataFrame, value: str, out: str = "successor") -> DataFrame:
    """Distinct numbers, each with the next larger one (NULL for the largest).

    The numbers are sorted within buckets of equal width; only each bucket's smallest number, at
    most ``SUCCESSOR_BUCKETS + 1`` in all, is put in order by a single task.
    """
    limits = values.agg(F.min(value).cast("double").alias("_least"), F.max(value).cast("double").alias("_most"))
    spread = (F.col(value).cast("double") - F.col("_least")) / (F.col("_most") - F.col("_least") + 1)
    bucket = F.floor(spread * SUCCESSOR_BUCKETS).alias("_bucket")
    dealt = values.distinct().join(F.broadcast(limits)).select(value, bucket)
    starts = dealt.groupBy("_bucket").agg(F.min(value).alias("_start"))
    following = F.lead("_start").over(Window.partitionBy(F.lit(0)).orderBy("_bucket"))
    starts = starts.select("_bucket", following.alias("_following"))
    inside = F.lead(value).over(Window.partitionBy("_bucket").orderBy(value))
    found = dealt.withColumn("_inside", inside).join(F.broadcast(starts), "_bucket")
    return found.select(value, F.coalesce("_inside", "_following").alias(out))


def narrowest_pieces(ranges: DataFrame, lo: str, hi: str, label: str, out: str = "range") -> DataFrame:
    """Cut overlapping ranges into disjoint ones: ``lo, hi`` and ``out``, the narrowest range that holds them.

    ``out`` is a struct of that range's own ``label, lo, hi``. Of equally narrow ranges the one
    that starts later counts, then the smaller label. The pieces lie between neighbouring starts and ends, so each belongs
    to one range as a whole and the answer at its first number holds for all of it. They suit
    :func:`range_lookup`. Each start and end is compared with the ranges that hold it, so the work grows with how many
    ranges overlap in one place.
    """
    usable = ranges.where(F.col(lo) <= F.col(hi)).groupBy(lo, hi).agg(F.min(label).alias(label))
    starts = usable.select(F.col(lo).alias("_first")).union(usable.select(F.try_add(F.col(hi), F.lit(1))))
    pieces = with_successor(starts.where("_first is not null"), "_first", "_next")
    width = F.col(hi).cast("decimal(20,0)") - F.col(lo)
    rank = F.struct(width, -F.col(lo).cast("decimal(20,0)"))
    found = range_join(pieces, usable, "_first", lo, hi)
    found = found.groupBy("_first", "_next").agg(F.min_by(F.struct(label, lo, hi), rank).alias(out))
    return found.select(F.col("_first").alias(lo), F.coalesce(F.col("_next") - 1, F.lit((1 << 63) - 1)).alias(hi), out)


def _start_hits(
    ranges: DataFrame, lo: str, hi: str, ident: list[str], profile: RangeProfile | None
) -> DataFrame:
    """Pairs (range ``a``, other range ``s``) where ``a`` holds the start of ``s``."""
    distinct = ranges.where(F.col(lo) <= F.col(hi)).select(*ident).distinct()
    starts = distinct.select(*[F.col(c).alias("s_" + c) for c in ident])
    hits = range_join(starts, distinct, "s_" + lo, lo, hi, profile=profile)
    a = F.struct(*[F.col(c).alias(c) for c in ident])
    s = F.struct(*[F.col("s_" + c).alias(c) for c in ident])
    return hits.where(a != s).select(a.alias("a"), s.alias("s"))


def overlapping_pairs(
    ranges: DataFrame, lo: str, hi: str, ident: list[str] | None = None, profile: RangeProfile | None = None
) -> DataFrame:
    """Every unordered pair of distinct ranges sharing at least one number.

    Two inclusive ranges overlap exactly when one of them holds the other's start, so the
    pairs come from a range join of the starts against the ranges. ``ident`` names the columns
    that identify a range (default: ``lo``, ``hi``); ranges are deduplicated on them first.
    Output: ``a_<col>`` and ``b_<col>`` for each identifying column, with ``a`` sorting first.
    """
    ident = ident or [lo, hi]
    hits = _start_hits(ranges, lo, hi, ident, profile)
    pairs = hits.select(F.least("a", "s").alias("a"), F.greatest("a", "s").alias("b")).distinct()
    return pairs.select(*[F.col("a." + c).alias("a_" + c) for c in ident], *[F.col("b." + c).alias("b_" + c) for c in ident])


class OverlappingRangesError(ValueError):
    """Raised when ranges that must be disjoint share a number."""


def assert_disjoint(
    ranges: DataFrame, lo: str, hi: str, ident: list[str] | None = None, profile: RangeProfile | None = None
) -> None:
    """Fail when two distinct ranges overlap; identical ranges count once."""
    example = _start_hits(ranges, lo, hi, ident or [lo, hi], profile).limit(1).collect()
    if example:
        a, s = example[0]["a"].asDict(), example[0]["s"].asDict()
        raise OverlappingRangesError(f"distinct ranges overlap, for example {a} and {s}")


def register_range_lookup(
    spark: SparkSession,
    name: str,
    ranges: DataFrame,
    lo: str,
    hi: str,
    label: str,
    default: str | None = UNKNOWN_PROVINCE,
    validate: bool = True,
):
    """Register ``name(point BIGINT) -> STRING`` for use in SQL text.

    The ranges must be disjoint (checked unless ``validate`` is false). The function ships a
    sorted copy of them to every executor, as number arrays (20 bytes a range) and a list of
    the distinct labels, and answers each batch of points with a vectorised binary search. A
    NULL point gives NULL. Range sets that do not fit the memory of a Python worker need a
    join: for joins written with the DataFrame API prefer :func:`range_lookup`,
    which stays in the JVM.
    """
    usable = ranges.where(F.col(lo) <= F.col(hi)).select(lo, hi, label).distinct()
    if validate:
        assert_disjoint(usable, lo, hi, [lo, hi, label])
    bounded = usable.toPandas()
    bounded = bounded.sort_values(lo, kind="mergesort")
    starts = bounded[lo].to_numpy(dtype=np.int64)
    ends = bounded[hi].to_numpy(dtype=np.int64)
    codes, labels = pd.factorize(bounded[label].to_numpy(dtype=object))
    codes = codes.astype(np.int32)
    shared = spark.sparkContext.broadcast((starts, ends, codes, labels, default))

    @F.arrow_udf("string")
    def lookup(points: pa.Array) -> pa.Array:
        starts_, ends_, codes_, labels_, default_ = shared.value
        missing = points.is_null().to_numpy(zero_copy_only=False)
        values = points.fill_null(0).to_numpy(zero_copy_only=False)
        result = np.full(len(values), default_, dtype=object)
        if len(starts_):
            idx = np.searchsorted(starts_, values, side="right") - 1
            safe = np.clip(idx, 0, len(starts_) - 1)
            hit = (idx >= 0) & (values <= ends_[safe])
            found = codes_[safe[hit]]
            result[hit] = np.where(found >= 0, labels_[found], None) if len(labels_) else None
        result[missing] = None
        return pa.array(result, pa.string())

    spark.udf.register(name, lookup)
    return lookup
