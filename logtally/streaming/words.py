"""Running word frequencies over a growing folder of text-line Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.tokens import tokens
from logtally.streaming import LINES_SCHEMA
from logtally.streaming.runner import start
from logtally.streaming.results import batch_writer, read_result


def start_word_count(
    spark: SparkSession, source: str, result: str, checkpoint: str, files_per_batch: int | None = None, once: bool = True
) -> list[StreamingQuery]:
    """Running ``word, cnt`` kept in the keyed result table ``result``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(source)
    counts = lines.select(F.explode(tokens("value")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return [start(counts.writeStream.outputMode("update").foreachBatch(batch_writer(result, ["word"])), checkpoint, once)]


def read_word_count(spark: SparkSession, result: str) -> DataFrame:
    """Current ``word, cnt``."""
    return read_result(spark, result, ["word"], "word STRING, cnt BIGINT")
