"""Comparing all rows of a group in blocks of bounded size, however large the group is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_blocks(rows: DataFrame, key: str, item: Column, size: int) -> DataFrame:
    """Deal the rows of each ``key`` into blocks so that any two of them meet in exactly one.

    A group of up to ``size`` rows is one block. A larger one is split by the hash of ``item``
    into parts of about ``size`` rows, and every two parts meet in a block of their own, so no
    task ever holds more than two parts. Adds ``lo, hi`` (the parts of the block) and ``part``
    (the row's own). In a block with ``lo < hi`` only rows of different parts are to be paired.
    """
    large = rows.groupBy(key).count().where(F.col("count") > size)
    large = large.select(key, F.ceil(F.col("count") / size).cast("int").alias("parts"))
    dealt = rows.join(large, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(item), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.withColumns({"lo": F.least("part", "other"), "hi": F.greatest("part", "other")}).drop("parts", "other")


def block_map(blocks: DataFrame, key: str, compare, schema: str) -> DataFrame:
    """Apply ``compare(frame)`` to every block of :func:`pair_blocks`; it returns a pandas frame or None."""
    keys = [key, "lo", "hi"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, keys):
            found = [x for block in split_groups(frame, keys) if (x := compare(block)) is not None and len(x)]
            if found:
                yield pd.concat(found)

    return blocks.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Re-cut sorted batches so that no group is spread over two of them."""
    held = None
    for frame in frames:
        if not len(frame):
            continue
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        start = _starts(frame, keys)[-1]
        if start:
            yield frame.iloc[:start]
        held = frame.iloc[start:]
    if held is not None:
        yield held


def split_groups(frame: pd.DataFrame, keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a sorted frame that have more than one row."""
    starts = np.append(_starts(frame, keys), len(frame))
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        if b - a > 1:
            yield frame.iloc[a:b]


def _starts(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    changed = np.zeros(len(frame), bool)
    changed[0] = True
    for key in keys:
        column = frame[key].to_numpy()
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest index that links ``left[k] - right[k]`` connect it with."""
    root = np.arange(n)
    while True:
        new = root.copy()
        least = np.minimum(root[left], root[right])
        np.minimum.at(new, root[left], least)
        np.minimum.at(new, root[right], least)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
