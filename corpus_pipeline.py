"""From raw documents to a training mix, stage by stage.

Each stage takes ``(spark, docs, tables_folder)`` and returns the documents it keeps, with their
columns; the last one adds how many copies the mix takes. Rows are judged one by one, also those
that repeat an id or have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import credentials, decontaminate, language, mixing, simhash
from logtally.llm.storage import saved, unused_name
from logtally.sources.tables import read_table


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """A written copy of ``docs`` in which every row has its own number, and the name of that new column."""
    number = unused_name("row_number", docs)
    return saved(docs.withColumn(number, F.monotonically_increasing_id())), number


def keep_identified_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters and those of no recognisable language."""
    rows, number = _numbered(docs)
    found = language.identify_language(rows, rows, F.col("text"), F.col("source"), keep=[number])
    return rows.join(found.where("identified").select(number), number, "left_semi").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row of every group of near-duplicates: one with the smallest id, or without any if none has one."""
    rows, number = _numbered(docs)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(number).alias("number"))
    found = simhash.near_duplicates(rows.select(key.alias("key"), "text"), id="key")
    first = found.where("key.number = component_id.number").select(F.col("key.number").alias(number))
    return rows.join(first, number, "left_semi").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = decontaminate.find_benchmark_text(rows, read_table(spark, "benchmark", tables))
    return found.where("contamination.n_hit = 0").select("row.*")


def mask_credentials(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut live-looking credentials out of the texts; ``n_chars`` follows the new text."""
    masked = credentials.mask_live_credentials(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each source at its target weight: documents of the mix with their number of ``copies``."""
    return mixing.take_mix(docs)


STAGES = [
    ("language identification", keep_identified_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("credential masking", mask_credentials),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's result is written and read again."""
    docs = read_table(spark, "documents", tables)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables))
    return docs
