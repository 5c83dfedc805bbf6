"""Intermediate results that survive the loss of an executor."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.layout import new_folder

#: Folders that :func:`saved` has written in this process.
_made: set[str] = set()


def saved(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared folder and return a frame that reads it from there.

    Lost executors then never repeat the work before this point. The files stay until the
    application's checkpoint folder is cleared.
    """
    folder = new_folder(frame.sparkSession)
    _made.add(folder)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def unused_name(name: str, *frames: DataFrame) -> str:
    """``name``, or with underscores added until no column of the frames is called so."""
    taken = {c.lower() for frame in frames for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def discard(frame: DataFrame) -> None:
    """Delete the files of a frame that :func:`saved` returned and that nothing reads any more."""
    spark, files = frame.sparkSession, frame.inputFiles()
    for folder in [f for f in _made if any(f.rpartition("/")[2] in file for file in files)]:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        _made.remove(folder)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Send at most ``rows`` rows at a time to Python workers, for what is run inside the block.

    Keeps the memory of workers low when rows hold whole texts; the session's own setting is put back.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)
