"""Language of documents by Bayesian fusion of everything known about them.

The text gives a likelihood for each language, from byte trigrams of labelled texts. Pages add
the language that their markup declares, the last part of their address, and their host: how
languages are spread over an address suffix, its domains and their hosts is counted over all
documents, and each level's shares are smoothed towards the level above. Likelihoods and priors
are multiplied into one posterior. It also holds the chance that the text is in none of the
languages: then every trigram is equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.storage import saved, small_batches

BUCKETS = 1 << 15
#: ASCII letters become lower case, other ASCII a space; all else stays.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
#: A letter is part of three trigrams, so each counts for a third.
WEIGHT = 1 / 3
#: Documents that the level above counts for in a smoothed share.
SMOOTHING = 5.0
BYTES_AT_ONCE = 1 << 18
#: Share of texts in no known language that is expected beforehand.
UNKNOWN = 1e-3


def trigrams(text: str | None) -> np.ndarray:
    """How often each hashed byte trigram occurs in the words of ``text``."""
    data = b" ".join((text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split())
    counts = np.zeros(BUCKETS, np.int64)
    data = b" " + data + b" " if data else b""
    for at in range(0, len(data) - 2, BYTES_AT_ONCE):
        b = np.frombuffer(data[at : at + BYTES_AT_ONCE + 2], np.uint8).astype(np.uint32)
        key = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
        counts += np.bincount((key * np.uint32(2654435761)) >> np.uint32(17), minlength=BUCKETS)
    return counts


def fit_text_model(labelled: DataFrame, text: str, lang: str, sample: int) -> tuple[list[str], np.ndarray]:
    """Languages, and for each trigram bucket the log-likelihood in every language.

    Learns from about ``sample`` labelled rows chosen by hash; rows without a label or text are skipped.
    """
    rows = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    total = max(1, rows.count())
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < min(1.0, sample / total) * (1 << 20))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for name, content in zip(frame["lang"], frame["text"], strict=True):
                sums[name] = sums.get(name, 0) + trigrams(content)
        for name, counts in sums.items():
            at = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": name, "bucket": at, "n": counts[at]})

    counts = rows.mapInPandas(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    with small_batches(labelled.sparkSession):
        counts = counts.toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(names)), 0.5)
    table[counts["bucket"], [names.index(x) for x in counts["lang"]]] += counts["n"]
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def identify_language(
    docs: DataFrame,
    labelled: DataFrame,
    text: Column,
    host: Column,
    domain: Column | None = None,
    suffix: Column | None = None,
    declared: Column | None = None,
    label_text: str = "text",
    label: str = "lang",
    sample: int = 20_000,
    least: float = 0.5,
    keep: list[str] | None = None,
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) and ``language, probability, identified``.

    ``text``, ``host``, ``domain``, ``suffix`` and ``declared`` are columns of ``docs``; what is
    null gives no evidence. ``identified`` is false when the text has no letters or no language
    reaches ``least``, as for random letters and unknown languages; ``language`` then is the best guess. With no labelled rows
    every language is null. Every row comes back, repeated rows too. An input column named like one
    of the three results should not be in ``keep``.
    """
    names, table = fit_text_model(labelled, label_text, label, sample)
    none = F.lit(None).cast("string")
    if not names:
        return docs.select(keep or docs.columns).withColumns({"language": none, "probability": F.lit(0.0), "identified": F.lit(False)})
    # Relative to equally likely trigrams, so that the likelihood of an unknown language is 1.
    shared = docs.sparkSession.sparkContext.broadcast(table + np.float32(np.log(BUCKETS)))

    def weigh(texts: pd.Series) -> pd.Series:
        logs = shared.value
        return pd.Series([(WEIGHT * (c @ logs)).tolist() if (c := trigrams(t)).any() else None for t in texts])

    code = F.lower(F.regexp_extract(F.coalesce(none if declared is None else declared, F.lit("")), "^[A-Za-z]+", 0))
    kept = keep or docs.columns
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"),
        F.pandas_udf(weigh, "array<double>")(text).alias("logs"),
        F.when(code.isin(names), code).alias("declared"),
        F.coalesce(none if suffix is None else suffix, F.lit("")).alias("suffix"),
        F.coalesce(none if domain is None else domain, F.lit("")).alias("domain"),
        F.coalesce(host.cast("string"), F.lit("")).alias("host"),
    )
    best = F.array_position("logs", F.array_max("logs")).cast("int") - 1
    with small_batches(docs.sparkSession):
        rows = saved(rows.withColumn("guess", best))
    own = [F.coalesce((F.col("guess") == k).cast("double"), F.lit(0.0)) for k in range(len(names))]
    level = rows.groupBy("suffix", "domain", "host").agg(F.array(*(F.sum(x) for x in own)).alias("counts"))
    level = _smoothed(saved(level), len(names))
    rows = rows.join(level, ["suffix", "domain", "host"])
    agree = rows.where("declared is not null and guess is not null").groupBy("declared").agg(*(F.sum(x).alias(f"n{k}") for k, x in enumerate(own)))
    agree = {r["declared"]: np.array(r[1:], float) for r in agree.collect()}  # one row per language at most
    totals = sum(agree.values(), np.zeros(len(names)))
    said = [
        F.coalesce(
            F.element_at(F.create_map(*(F.lit(x) for n in names for x in (n, float(np.log((agree.get(n, totals * 0)[k] + 0.5) / (totals[k] + 0.5 * len(names))))))), F.col("declared")),
            F.lit(0.0),
        )
        for k in range(len(names))
    ]
    # A document's own guess must not speak for it again through its host.
    n = F.aggregate("counts", F.lit(0.0), lambda a, x: a + x)
    has = F.when(F.col("guess").isNull(), 0.0).otherwise(1.0)
    prior = [(F.col("counts")[k] - own[k] + SMOOTHING * F.col("above")[k]) / (n - has + SMOOTHING) for k in range(len(names))]
    logs = F.array(*(F.coalesce(F.col("logs")[k], F.lit(0.0)) + said[k] + F.log(prior[k]) for k in range(len(names))))
    rows = rows.withColumn("posterior", logs).withColumn("top", F.array_max("posterior"))
    language = F.element_at(F.array(*map(F.lit, names)), F.array_position("posterior", F.col("top")).cast("int"))
    unknown = F.exp(float(np.log(UNKNOWN)) - F.col("top"))
    chance = 1 / F.aggregate("posterior", unknown, lambda a, x: a + F.exp(x - F.col("top")))
    # Worked out before the caller's columns appear under their own names, which may be the same as the ones used here.
    found = F.struct(language.alias("language"), chance.alias("probability"), F.col("guess").isNotNull().alias("letters"))
    return rows.select("row", found.alias("found")).select(
        *(F.col("row")[c].alias(c) for c in kept),
        F.col("found.language").alias("language"),
        F.col("found.probability").alias("probability"),
        (F.col("found.letters") & (F.col("found.probability") >= least)).alias("identified"),
    )


def _smoothed(hosts: DataFrame, size: int) -> DataFrame:
    """Add ``above``: the language shares that a host's domain, suffix and the whole corpus lead to expect."""

    def total(*keys: str) -> DataFrame:
        return hosts.groupBy(*keys).agg(F.array(*(F.sum(F.col("counts")[k]) for k in range(size))).alias("sums"))

    everything = total().first()["sums"] or [0.0] * size
    shares = [(x + 1) / (sum(everything) + size) for x in everything]
    above = F.array(*map(F.lit, shares))
    levels = total("suffix").withColumn("above", _shares("sums", above, size)).drop("sums")
    levels = total("suffix", "domain").join(levels, "suffix").withColumn("above", _shares("sums", F.col("above"), size)).drop("sums")
    return hosts.join(levels, ["suffix", "domain"])


def _shares(sums: str, above: Column, size: int) -> Column:
    n = F.aggregate(sums, F.lit(0.0), lambda a, x: a + x)
    return F.array(*((F.col(sums)[k] + SMOOTHING * above[k]) / (n + SMOOTHING) for k in range(size)))


def page_evidence(url: str = "url", html: str = "html") -> dict[str, Column]:
    """What :func:`identify_language` can use of a web page: visible text, address and ``<html lang>``."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    markup = r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&#?\w+;"
    return {
        "text": F.regexp_replace(F.col(html), markup, " "),
        "host": host,
        "domain": F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1),
        "suffix": F.regexp_extract(host, r"([^.]+)$", 1),
        "declared": F.regexp_extract(F.col(html), r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z]+)""", 1),
    }
