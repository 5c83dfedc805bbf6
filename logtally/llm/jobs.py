"""The operators applied to whole tables; every job takes ``(spark, tables_folder)``."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm import (
    centroids,
    credentials,
    decontaminate,
    embeddings,
    language,
    licenses,
    mixing,
    ppm,
    repeats,
    simhash,
    toxicity,
    warc,
)
from logtally.operators.layout import new_folder
from logtally.sources.tables import read_table

#: Up to so many labels are sent to the texts; more are joined by a shuffle, which moves the texts as well.
LABELS_SENT = 2_000_000


def _fold(id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of several folds, by the CRC-32 of its id written as text."""
    return F.coalesce(F.pmod(F.crc32(F.col(id).cast("string")), F.lit(folds)) == fold, F.lit(False))


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate embeddings: ``vec_id, n_links, component_id, kept``; one vector of each component is kept."""
    found = embeddings.link_embeddings(read_table(spark, "embeddings", tables))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def texts_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without repeated 400-byte strings: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    cut = repeats.remove_repeats(read_table(spark, "documents", tables))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to web archives and read them back: ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    folder = new_folder(spark)
    warc.write_pages(read_table(spark, "pages", tables), folder)
    return warc.page_records(warc.read_archives(spark, folder, payload=False))


def document_log_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-model and word-count scores of all documents, learned from four fifths of them.

    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    """
    held_out = _fold("doc_id", 5, 1)
    scored = ppm.score_documents(read_table(spark, "documents", tables), ~held_out)
    return scored.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all sources takes from each document: ``doc_id, size, source_size, target, taken, copies``."""
    mix = mixing.mix_sources(read_table(spark, "documents", tables))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken, "copies")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark text in each document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, spans``."""
    docs = read_table(spark, "documents", tables).select("doc_id", "text")
    found = decontaminate.find_benchmark_text(docs, read_table(spark, "benchmark", tables))
    return found.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"),
        "contamination.spans",
    )


def text_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document and every web page: ``doc_id, page_id, language, probability, identified``.

    Documents have their source for a host; pages also bring markup and address. One of the two ids is null.
    """
    docs, none = read_table(spark, "documents", tables), F.lit(None)
    pages, evidence = read_table(spark, "pages", tables), language.page_evidence()
    rows = docs.select(
        "doc_id",
        none.cast("long").alias("page_id"),
        "text",
        F.col("source").alias("host"),
        *(none.cast("string").alias(c) for c in ("domain", "suffix", "declared")),
    )
    rows = rows.union(pages.select(none.cast("long"), "page_id", *(evidence[c] for c in rows.columns[2:])))
    columns = {c: F.col(c) for c in rows.columns[2:]}
    return language.identify_language(rows, docs, **columns, keep=["doc_id", "page_id"])


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Chance that a document is toxic, learned from three quarters of the labels: ``doc_id, held_out, score, predicted``."""
    docs, held_out = read_table(spark, "documents", tables).select("doc_id", "text"), _fold("doc_id", 4, 2)
    labels = read_table(spark, "labels", tables).select("doc_id", "toxic").where(~held_out)
    if labels.count() <= LABELS_SENT:
        labels = F.broadcast(labels)
    scored = toxicity.score_toxicity(docs, docs.join(labels, "doc_id"))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Similarity hash and near-duplicate group of every document: ``doc_id, fingerprint, component_id``."""
    return simhash.near_duplicates(read_table(spark, "documents", tables))


def credentials_found(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: ``doc_id``, counts by kind, digest and list of spans, and how many look live.

    A span reads ``kind:start:end`` in code points, end exclusive. ``base_sha256`` covers the
    kinds assign, access and hex; ``spans`` has all kinds.
    """
    found = credentials.find_credentials(read_table(spark, "documents", tables))

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"].isin(*credentials.BASE_KINDS))
    return found.select(
        "doc_id",
        *map(number, credentials.BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Eight clusters of the embeddings: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    Distances are squared and exact on the integer grid; an inertia adds them up over a cluster or over all vectors.
    """
    members, points = centroids.cluster_vectors(read_table(spark, "embeddings", tables))
    names = [(k, hashlib.sha256(",".join(map(str, p)).encode()).hexdigest()) for k, p in enumerate(points.tolist())]
    sums = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    sums = sums.join(spark.createDataFrame(names, "cluster int, centroid_sha256 string"), "cluster")
    return members.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def licenses_found(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that each document names.

    ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, found``. The base
    columns cover the phrases that every scan reports, ``score`` says how far the document's licences restrict reuse.
    """
    found = licenses.find_licenses(read_table(spark, "documents", tables).select("doc_id", "text"))
    base = F.filter("licenses.found", lambda p: p["base"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    words = F.transform(base, lambda p: p["word"])
    return found.select(
        "doc_id",
        "licenses.n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("licenses.found")).alias("labels"),
        F.col("licenses.restricts").alias("score"),
        "licenses.found",
    )
