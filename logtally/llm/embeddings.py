"""Near-duplicate embeddings through learned binary codes.

Iterative quantisation learns a rotation of the principal axes under which the signs of the
coordinates lose least, which also balances the bits. The code is cut into substrings, each of
which indexes a table; vectors that agree on a whole substring meet in a bucket. There
short sketches are compared first (on which sides of random planes the vectors lie), so that only those with a close
one beside them are fetched and compared by their original coordinates. The length of the substrings follows the number of
vectors, and the number of tables follows from the recall asked for at the threshold.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.blocks import block_map, local_roots, pair_blocks
from logtally.llm.graph import connected_components
from logtally.llm.storage import saved


def learn_rotation(sample: np.ndarray, seed: int, steps: int = 30) -> np.ndarray:
    """Matrix that turns unit vectors into coordinates whose signs are the code (principal axes, then a rotation)."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    projected = sample @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))
    for _ in range(steps):
        signs = np.where(projected @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(projected.T @ signs)
        rotation = left @ right
    return axes @ rotation


#: Planes, and so bits, that vectors of a bucket are compared by before they are fetched.
SKETCH_BITS = 256


def most_bits_apart(threshold: float) -> int:
    """Differing bits of two sketches that hardly any pair at the threshold exceeds: six standard deviations above the mean."""
    differ = math.acos(threshold) / math.pi
    return math.ceil(SKETCH_BITS * differ + 6 * math.sqrt(SKETCH_BITS * differ * (1 - differ)))


def plan_tables(rows: int, threshold: float, recall: float, bucket: int) -> tuple[int, int]:
    """Bits of a substring and number of tables.

    Buckets hold about ``bucket`` of ``rows`` vectors. Two vectors at the threshold agree on a
    bit with chance ``1 - angle / pi``, which gives the tables needed to meet at least once.
    """
    bits = max(4, min(24, round(math.log2(max(rows, 1) / bucket))) if rows > bucket else 4)
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def _matrix(vectors: pd.Series, kind: str) -> np.ndarray:
    """Packed vectors as rows of unit length, in double precision."""
    rows = np.frombuffer(b"".join(map(bytes, vectors)), kind).reshape(len(vectors), -1).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def link_embeddings(
    embeddings: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.98,
    sample: int = 20_000,
    bucket: int = 256,
    block: int = 2048,
) -> DataFrame:
    """``id, n_links, component_id`` for every row of ``embeddings``.

    Two vectors are linked when their cosine, in double precision, is at least ``threshold``;
    no pair below it is linked, and a pair at it is found with chance ``recall``, closer pairs
    with a higher one. ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable. Equal vectors are compared once and counted with their number.
    Null and zero vectors and those with null or non-finite components have no links; so have
    rows with a null id. Vectors of different lengths are not linked; each length has its own
    index, with rotations fitted on about ``sample`` vectors chosen by hash. All vectors are indexed.
    """
    kind = "f4" if embeddings.schema[vector].dataType.elementType.typeName() == "float" else "f8"

    def pack(vectors: pd.Series) -> pd.Series:
        def one(v) -> bytes | None:
            if v is None or not len(v):
                return None
            row = np.array([np.nan if x is None else x for x in v] if getattr(v, "dtype", None) == object else v, kind)
            return (row + 0.0).tobytes() if np.isfinite(row).all() and row.any() else None

        return pd.Series([one(v) for v in vectors], dtype=object)

    rows = saved(embeddings.select(F.col(id).alias("id"), F.pandas_udf(pack, "binary")(F.col(vector)).alias("vector")))
    usable = rows.where("vector is not null and id is not null")
    lengths = usable.groupBy(F.octet_length("vector").alias("size")).count().orderBy("size").collect()
    if not lengths:
        return rows.select(F.col("id").alias(id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    classes = [
        _link_classes(usable.where(F.octet_length("vector") == x["size"]), x["count"], kind, threshold, recall, sample, bucket, block)
        for x in lengths
    ]
    classes = reduce(DataFrame.unionByName, classes)
    linked = rows.where("id is not null and vector is not null").join(classes, "vector", "left")
    alone = rows.where("id is null or vector is null").withColumns({"n_links": F.lit(None), "component_id": F.lit(None)})
    return linked.unionByName(alone).select(
        F.col("id").alias(id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def _link_classes(
    usable: DataFrame, total: int, kind: str, threshold: float, recall: float, sample: int, bucket: int, block: int
) -> DataFrame:
    """``vector, n_links, component_id`` for the distinct ones of ``total`` packed vectors of one length."""
    classes = usable.groupBy("vector").agg(F.min("id").alias("item"), F.count("*").alias("copies"))
    fitted = usable.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) <= min(1.0, sample / total) * (1 << 20))
    fitted = _matrix(fitted.select("vector").toPandas()["vector"], kind) if total else None
    if not len(fitted):
        fitted = _matrix(pd.Series([usable.first()["vector"]]), kind)
    bits, tables = plan_tables(total, threshold, recall, bucket)
    bits = min(bits, fitted.shape[1])
    each = fitted.shape[1] // bits
    turns = np.hstack([learn_rotation(fitted, seed)[:, : each * bits] for seed in range(-(-tables // each))])[:, : tables * bits]
    planes = np.random.default_rng(0).normal(size=(fitted.shape[1], SKETCH_BITS))
    weights = 1 << np.arange(bits)

    def encode(vectors: pd.Series) -> pd.Series:
        signs = (_matrix(vectors, kind) @ turns >= 0).reshape(len(vectors), tables, bits)
        return pd.Series(list((signs * weights).sum(axis=2)), dtype=object)

    def sketch(vectors: pd.Series) -> pd.Series:
        return pd.Series([x.tobytes() for x in np.packbits(_matrix(vectors, kind) @ planes >= 0, axis=1)], dtype=object)

    keys, sketches = F.pandas_udf(encode, "array<int>")(F.col("vector")), F.pandas_udf(sketch, "binary")(F.col("vector"))
    coded = saved(classes.withColumns({"keys": keys, "sketch": sketches}))
    dealt = coded.select("item", "sketch", F.posexplode("keys").alias("table", "value"))
    dealt = dealt.withColumn("bucket", F.col("value").cast("long") * tables + F.col("table")).select("item", "sketch", "bucket")
    apart = most_bits_apart(threshold)

    def nominate(frame: pd.DataFrame) -> pd.DataFrame | None:
        """Members of a block with another one whose sketch is close."""
        codes, part = np.frombuffer(b"".join(map(bytes, frame["sketch"])), np.uint64).reshape(len(frame), -1), frame["part"].to_numpy()
        left, right = np.flatnonzero(part == frame["lo"].iat[0]), np.flatnonzero(part == frame["hi"].iat[0])
        if not len(left) or not len(right):
            return None
        distance = sum(np.bitwise_count(codes[left, None, word] ^ codes[None, right, word]).astype(np.int16) for word in range(codes.shape[1]))
        close = (distance <= apart) & (left[:, None] != right)
        members = np.union1d(left[close.any(axis=1)], right[close.any(axis=0)])
        return frame.iloc[members][["item", "bucket"]]

    near = saved(block_map(pair_blocks(dealt, "bucket", F.col("item"), block), "bucket", nominate, "item long, bucket long").distinct())
    dealt = near.withColumn("table", F.pmod("bucket", F.lit(tables)).cast("int")).join(coded.drop("sketch"), "item")
    dealt = pair_blocks(dealt, "bucket", F.col("item"), block)

    def compare(frame: pd.DataFrame) -> pd.DataFrame | None:
        table, low, high = frame["table"].iat[0], frame["lo"].iat[0], frame["hi"].iat[0]
        keys = np.stack(frame["keys"].to_numpy())[:, :table]
        if table and (keys == keys[0]).all(axis=0).any():
            return None  # all of these have met in an earlier table
        unit, part = _matrix(frame["vector"], kind), frame["part"].to_numpy()
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        i, j = np.nonzero(unit[left] @ unit[right].T >= threshold)
        i, j = left[i], right[j]
        new = (i < j) if low == high else np.ones(len(i), bool)
        for earlier in range(table):
            new &= keys[i, earlier] != keys[j, earlier]
        i, j = i[new], j[new]
        items, copies = frame["item"].to_numpy(), frame["copies"].to_numpy()
        links = np.bincount(i, copies[j], len(frame)) + np.bincount(j, copies[i], len(frame))
        linked = np.flatnonzero(links)
        root = local_roots(len(frame), i, j)
        return pd.DataFrame({"item": items[linked], "root": items[root[linked]], "links": links[linked].astype(np.int64)})

    found = saved(block_map(dealt, "bucket", compare, "item long, root long, links long"))
    links = found.groupBy("item").agg(F.sum("links").alias("links"))
    component = connected_components(found, "item", "root").withColumnRenamed("node", "item")
    classes = coded.select("vector", "item", "copies").join(links, "item", "left").join(component, "item", "left")
    return classes.select(
        "vector",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "item").alias("component_id"),
    )
