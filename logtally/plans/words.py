"""Word frequencies over plain-text lines (``line_id, file_name, value``).

Tokens follow :func:`logtally.functions.tokens.tokens`. Counting explodes tokens inside the
scan stage and combines counts map-side, so a very frequent word or a very long line costs
partial counts, not shuffled rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.tokens import tokens
from logtally.operators.aggregates import count_by
from logtally.operators.layout import new_folder, stored
from logtally.operators.ranking import top_n_per_group
from logtally.sources.tables import read_table
from logtally.sources.text import write_tuples

__all__ = [
    "tokenize_lines",
    "word_count",
    "word_count_per_file",
    "top_words_per_file",
    "notes_search_index",
    "ranked_notes_search",
]

LINES = "text_lines"


def _lines(spark, tables, lines) -> DataFrame:
    return read_table(spark, LINES, tables, lines)


def words_of(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token: the ``keep`` columns plus ``word``."""
    return lines.select(*(keep or []), F.explode(tokens(value)).alias("word"))


def tokenize_lines(spark: SparkSession, tables: str | None = None, *, lines: str | None = None) -> DataFrame:
    """``line_id, pos, word`` for every token, ``pos`` counting from 0 within its line."""
    return _lines(spark, tables, lines).select("line_id", F.posexplode(tokens("value")).alias("pos", "word"))


def word_count(
    spark: SparkSession, tables: str | None = None, *, lines: str | None = None, out: str | None = None
) -> DataFrame:
    """``word, cnt`` over all lines, highest count first; the empty token is a word.

    With ``out`` the counts are also written as a text folder of ``(word,cnt)`` lines; the
    folder must not exist yet. The returned frame is computed again when it is read; cache it
    first if both are needed and the vocabulary fits in executor memory and disk.
    """
    counts = count_by(words_of(_lines(spark, tables, lines).select("value")), "word")
    ordered = counts.orderBy(F.col("cnt").desc(), F.col("word"))
    if out is not None:
        write_tuples(ordered, out)
    return ordered


def word_count_per_file(spark: SparkSession, tables: str | None = None, *, lines: str | None = None) -> DataFrame:
    """``file_name, word, cnt``: occurrences of every token within each file."""
    return count_by(words_of(_lines(spark, tables, lines), keep=["file_name"]), "file_name", "word")


def top_words_per_file(
    spark: SparkSession, tables: str | None = None, *, lines: str | None = None, n: int = 3
) -> DataFrame:
    """The ``n`` most frequent tokens of every file, ties by word: ``file_name, word, cnt, rn``."""
    counts = word_count_per_file(spark, tables, lines=lines)
    return top_n_per_group(counts, ["file_name"], "cnt", ["word"], n).select("file_name", "word", "cnt", "rn")


def notes_search_index(
    spark: SparkSession, tables: str | None = None, *, lines: str | None = None, out: str | None = None
) -> DataFrame:
    """Files of every word, those using it most first: ``word, n_files, files`` (``file_name, cnt``).

    The index is written to ``out`` (which must not exist yet; by default a new folder below the
    checkpoint folder) in order of words, so a filter on ``word`` reads only the part that can hold it.
    """
    counts = word_count_per_file(spark, tables, lines=lines).where("word != ''")
    entry = F.struct((-F.col("cnt")).alias("less"), "file_name")
    index = counts.groupBy("word").agg(F.array_sort(F.collect_list(entry)).alias("files"))
    files = F.transform("files", lambda f: F.struct(f["file_name"].alias("file_name"), (-f["less"]).alias("cnt")))
    index = index.select("word", F.size("files").cast("bigint").alias("n_files"), files.alias("files"))
    out = out or new_folder(spark)
    index.repartitionByRange("word").sortWithinPartitions("word").write.mode("errorifexists").parquet(out)
    return spark.read.schema(index.schema).parquet(out)


def ranked_notes_search(
    spark: SparkSession, tables: str | None = None, *, search: str, lines: str | None = None, k: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Files that hold any word of ``search``, best first: ``file_name, matched, score`` (the BM25 formula).

    A word says more the fewer files hold it and the more often it occurs; ``k`` sets how soon repeats stop
    counting, and ``b`` how much long files are held back. ``matched`` counts the different search words found. Words are compared as they
    stand, with case and punctuation; a word repeated in ``search`` counts once. Every line becomes one
    number per search word before anything is shuffled.
    """
    words = sorted({w for w in search.split(" ") if w})
    found = F.filter(tokens("value"), lambda w: w != "")
    rows = _lines(spark, tables, lines).select("file_name", found.alias("words"))

    def times(word: str) -> Column:
        return F.size(F.filter("words", lambda w: w == word))

    counts = [F.sum(F.size("words")).alias("len"), *(F.sum(times(w)).alias(f"tf_{i}") for i, w in enumerate(words))]
    files = stored(rows.groupBy("file_name").agg(*counts).where("len > 0"))
    holding = [F.count_if(F.col(f"tf_{i}") > 0) for i in range(len(words))]
    n, average, *frequent = files.agg(F.count(F.lit(1)), F.avg("len"), *holding).first()
    matched, score = F.lit(0).cast("bigint"), F.lit(0.0)
    for i, df in enumerate(frequent):
        tf = F.col(f"tf_{i}")
        matched += (tf > 0).cast("bigint")
        score += math.log(1 + (n - df + 0.5) / (df + 0.5)) * tf * (k + 1) / (tf + k * (1 - b + b * F.col("len") / (average or 1)))
    return files.select("file_name", matched.alias("matched"), score.alias("score")).where("matched > 0").orderBy(F.desc("score"))
