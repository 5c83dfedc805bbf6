"""A keyed result table fed by a streaming aggregation, readable at any time.

Each micro-batch writes the rows it changed (update output mode) into its own folder
``<path>/epoch=<batch id>/attempt=<uuid>`` and then adds a one-row commit record. Once
``FULL_EVERY`` batches have passed, the whole table is written the same way, so readers open
that full copy and the few batches after it, however long the stream has run. Per key the row
of the latest batch counts.

Only committed attempts are read. A batch that is replayed after a failure writes a new attempt
with the same rows, so the table never double counts, and no file is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

#: Batches between two full copies of the table.
FULL_EVERY = 100
_RECORD = "epoch BIGINT, attempt STRING"


def write_full(rows: DataFrame, path: str, epoch: int = 0) -> None:
    """Store ``rows`` as the whole table as of batch ``epoch``."""
    _write(rows, path, epoch, f"{path}/_full")


def latest_full(spark: SparkSession, path: str) -> Row | None:
    """Record of the latest full copy, if one was ever finished."""
    records = _records(spark, f"{path}/_full")
    return records and records.orderBy(F.desc("epoch"), "attempt").first()


def attempt_folder(path: str, record: Row) -> str:
    return f"{path}/epoch={record['epoch']}/attempt={record['attempt']}"


def _write(rows: DataFrame, path: str, epoch: int, records: str) -> None:
    record = Row(epoch=epoch, attempt="a" + uuid.uuid4().hex)  # a letter first keeps the folder value a string
    rows.write.mode("errorifexists").parquet(attempt_folder(path, record))
    committed = rows.sparkSession.createDataFrame([record], _RECORD)
    committed.coalesce(1).write.mode("append").parquet(records)


def _records(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.schema(_RECORD).parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _changes_after(path: str, full: Row | None) -> str:
    """Folder with the records of the batches that follow a full copy."""
    return f"{path}/_changes/after={full['epoch'] if full else 'start'}"


def batch_writer(path: str, keys: list[str], full_every: int = FULL_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch's changed rows, and at times the whole table."""
    path = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        full = latest_full(spark, path)
        _write(batch, path, batch_id, _changes_after(path, full))
        if batch_id - (full["epoch"] if full else -1) >= full_every:
            write_full(read_result(spark, path, keys), path, batch_id)

    return write


def _committed(spark: SparkSession, path: str) -> list[Row]:
    """Records of the latest full copy and of the batches after it, which are few by design."""
    full = latest_full(spark, path)
    changes = _records(spark, _changes_after(path, full))
    return ([full] if full else []) + (changes.collect() if changes else [])


def read_result(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The current table: per key, the row from the latest committed batch.

    ``schema`` (DDL of the stored columns) gives an empty table before the first commit;
    without it a table that does not exist yet is an error.
    """
    path = path.rstrip("/")
    committed = _committed(spark, path)
    if not committed:
        if schema is None:
            raise ValueError(f"no result table at {path}")
        return spark.createDataFrame([], schema)
    data = spark.read.option("basePath", path).parquet(*(attempt_folder(path, r) for r in committed))
    values = [c for c in data.columns if c not in keys and c not in ("epoch", "attempt")]
    latest = data.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_row"))
    return latest.select(*keys, *[F.col("_row." + c).alias(c) for c in values])


def compact(spark: SparkSession, path: str, keys: list[str], out: str) -> None:
    """Write the current table (latest committed row per key) as a full copy to a new table ``out``.

    The copy keeps the number of the latest batch, so readers can go on with ``out``, and so can
    the stream that fed ``path`` when it is started again with its own checkpoint. The source
    folder is left as it is.
    """
    latest = max((r["epoch"] for r in _committed(spark, path.rstrip("/"))), default=0)
    write_full(read_result(spark, path, keys), out.rstrip("/"), latest)
