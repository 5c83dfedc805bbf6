"""Data layout and reuse: co-location, durable materialisation, partition profiles, replication."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` or set on the context, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured or spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """Name of a new folder below the checkpoint folder, which the driver and all executors reach.

    A local session without a checkpoint folder gets a temporary one; on a cluster it must be set.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="logtally-"))
    return f"{context.getCheckpointDir()}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, directory: str | None = None) -> DataFrame:
    """Write ``df`` to reliable storage and return a frame whose lineage starts there.

    Only the returned frame has its lineage cut. The folder is ``directory`` when the session
    has no checkpoint folder yet, otherwise the session's own shared folder is used, so lost
    executors recompute nothing upstream of this point.
    """
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        if not directory:
            raise ValueError("no checkpoint folder: set spark.checkpoint.dir or pass directory")
        spark.sparkContext.setCheckpointDir(directory)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint folder and return a frame that reads it from there."""
    folder = new_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def spread(df: DataFrame, min_partitions: int) -> DataFrame:
    """Round-robin rows over ``min_partitions`` tasks when ``df`` arrives in fewer.

    A small table stored as one large row group scans as a single task; spreading it lets
    the CPU-heavy work that follows use every core. No job does this by itself, since it shuffles
    the input. Select only the needed columns before calling it.
    """
    if df.rdd.getNumPartitions() >= min_partitions:
        return df
    return df.repartition(min_partitions)


def colocate_by(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition rows so that all rows of a key share a partition (keys may share one too)."""
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)


def with_partition_id(df: DataFrame, value: str, out: str = "tag") -> DataFrame:
    """Tag each row as ``part:<partition index>,ele:<value>``."""
    return df.withColumn(out, F.format_string("part:%d,ele:%s", F.spark_partition_id(), F.col(value)))


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition: ``part, cnt``."""
    return df.groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("cnt"))


def replicate(df: DataFrame, times: int, out: str = "copy_id") -> DataFrame:
    """``times`` copies of every row, numbered 0 to ``times - 1`` in the INT column ``out``.

    The copies are generated inside each task from the row itself, so nothing is shuffled or
    broadcast and the work spreads exactly as the input does.
    """
    if times < 0:
        raise ValueError("times must be >= 0")
    if times == 0:
        return df.select(F.lit(0).alias(out), "*").where(F.lit(False))
    copies = F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias(out)
    return df.select(copies, "*")
