"""Mixing sources to target weights by entropy balancing.

Every word of the corpus starts with its document's base rate. Balancing looks for the rates
closest to these (in relative entropy) under which each source gives its target number of
words. The dual of that problem is convex, with one multiplier per source: a document's rate is
its base rate times the exponential of the multiplier, up to the most copies allowed. Newton's
method solves for the multipliers; each step sums words over all documents. Rates are then
rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.storage import saved, unused_name

WORD = r"[^\x20\x09-\x0D]+"
#: Ways of rounding that are tried for each source.
DRAWS = 32


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``source, words, target`` from ``source, words``.

    Sources in code-point order (null last) take the ``weights`` in turn. They divide
    ``share`` times all words by weight, but none gets more than ``most`` times its own words;
    what is cut off is divided again among the others. Sources are levelled in order of
    ``words / weight``: one is full when everything that fits at its level is within the total.
    The windows below run over one row per source.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights)))
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    rows = rows.withColumns({"limit": F.col("words") * most, "level": F.col("words") * most / F.col("weight")})
    everything = Window.partitionBy()
    upto = Window.orderBy("level", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"total": share * F.sum("words").over(everything), "full_words": F.sum("limit").over(upto)})
    rest = F.sum("weight").over(everything) - F.sum("weight").over(upto)
    rows = rows.withColumn("full", F.col("full_words") + F.col("level") * rest <= F.col("total"))
    taken = F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(
        F.least("limit", (F.col("total") - taken) * F.col("weight") / open_weight)
    )
    return rows.select("source", "words", target.alias("target"))


def balance(cells: DataFrame, targets: DataFrame, most: float, tolerance: float = 1e-9, steps: int = 100) -> DataFrame:
    """``source, words, target, multiplier`` that solve the dual problem.

    ``cells`` has the words of each ``source, base`` rate. Multipliers start where all
    documents of a source are at the limit and move by Newton steps; a step that leaves the
    interval known to hold the solution goes to its middle instead.
    """
    known = cells.withColumnsRenamed({"source": "_source", "words": "_words"})
    same = F.col("_source").eqNullSafe(F.col("source"))
    rates = known.groupBy("_source").agg(F.min("base").alias("least"), F.max("base").alias("largest"))
    state = targets.where("target > 0").join(rates, same).select(
        "source",
        "words",
        "target",
        F.log(F.lit(float(most)) / F.col("least")).alias("multiplier"),
        (F.log(F.col("target") / F.col("words") / F.col("largest")) - 1e-6).alias("low"),
        F.log(F.lit(float(most)) / F.col("least")).alias("high"),
    )
    rate, keys = F.col("base") * F.exp("multiplier"), ["source", "words", "target", "multiplier", "low", "high"]
    for _ in range(steps):
        sums = known.join(state, same).groupBy(keys).agg(
            F.sum(F.col("_words") * F.least(rate, F.lit(most))).alias("got"),
            F.sum(F.when(rate <= most * (1 + 1e-9), F.col("_words") * rate)).alias("slope"),
        )
        gap = F.col("target") - F.col("got")
        sums = sums.withColumns({"close": F.abs(gap) <= tolerance * F.col("target"), "step": gap / F.col("slope")})
        low = F.when(gap > 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(gap < 0, F.col("multiplier")).otherwise(F.col("high"))
        sums = sums.withColumns({"low": low, "high": high, "next": F.col("multiplier") + F.col("step")})
        inside = (F.col("next") > F.col("low")) & (F.col("next") < F.col("high"))
        moved = F.when(inside, F.col("next")).otherwise((F.col("low") + F.col("high")) / 2)
        state = saved(sums.withColumn("multiplier", F.when(F.col("close"), F.col("multiplier")).otherwise(moved)))
        if not state.where("not close").limit(1).count():
            break
    empty = targets.where("target <= 0 or target is null").withColumn("multiplier", F.lit(0.0))
    return state.select("source", "words", "target", "multiplier").union(empty)


def _copies(base: Column, multiplier: Column, most: int, id: Column, draw: Column) -> Column:
    """A document's rate rounded down or up, up as often as its fraction says; the same for the same id and draw."""
    chance = F.pmod(F.xxhash64(id, draw), F.lit(1 << 30)) / (1 << 30)
    return F.least(F.floor(base * F.exp(multiplier) + 1e-9 + chance), F.lit(most)).cast("int")


def mixing_plan(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    base: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and what to do with each source.

    The first frame has ``id, source, size, base`` for every row of ``docs``; the second
    ``source, words, target, multiplier, draw``. ``base`` is a positive rate per document that
    the mix should stay close to, 1 by default. Of ``DRAWS`` ways to round, each source uses
    the one whose words come nearest its target.
    """
    base = (F.lit(1.0) if base is None else base).cast("double")
    sized = saved(
        docs.select(
            F.col(id).alias("id"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            base.alias("base"),
        )
    )
    cells = saved(sized.groupBy("source", "base").agg(F.sum("size").alias("words")))
    words = cells.groupBy("source").agg(F.sum("words").alias("words"))
    plan = balance(cells, source_targets(words, [float(w) for w in weights], share, most), most)
    copies = [_copies(F.col("base"), F.col("multiplier"), most, F.col("id"), F.lit(k)) for k in range(DRAWS)]
    tried = _with_plan(sized, plan).groupBy("source", "words", "target", "multiplier")
    tried = tried.agg(*(F.sum(F.col("size") * copies[k]).alias(f"draw_{k}") for k in range(DRAWS)))
    ways = F.array(*(F.struct(F.abs(F.col(f"draw_{k}") - F.col("target")).alias("off"), F.lit(k).alias("k")) for k in range(DRAWS)))
    return sized, saved(tried.select("source", "words", "target", "multiplier", F.array_min(ways)["k"].alias("draw")))


def _with_plan(rows: DataFrame, plan: DataFrame, source: str = "source") -> DataFrame:
    plan = plan.withColumnRenamed("source", "_plan_source")
    return rows.join(plan, rows[source].eqNullSafe(plan["_plan_source"])).drop("_plan_source")


def mix_sources(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """``id, source, size, source_size, target, copies`` for every row of ``docs``.

    ``size`` is the number of words, ``copies`` how often the mix takes the document (0 to
    ``most``). Options are those of :func:`mixing_plan`. Null texts have size 0; a null source
    is a source of its own; rows with equal ids are rounded alike; an empty table gives an
    empty result. The same input always gives the same mix.
    """
    sized, plan = mixing_plan(docs, id, text, source, **options)
    return _with_plan(sized, plan).select(
        F.col("id").alias(id),
        F.col("source").alias(source),
        "size",
        F.col("words").alias("source_size"),
        "target",
        _copies(F.col("base"), F.col("multiplier"), options.get("most", 2), F.col("id"), F.col("draw")).alias("copies"),
    )


def take_mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each with its number of ``copies`` (column added last).

    An existing column ``copies`` is replaced.
    """
    base = F.lit(1.0) if options.get("base") is None else options["base"]
    _, plan = mixing_plan(docs, id, text, source, **options)
    name = unused_name("plan", docs)
    plan = plan.select(F.struct("source", "multiplier", "draw").alias(name))
    taken = docs.join(plan, docs[source].eqNullSafe(plan[name]["source"]))
    copies = _copies(base, F.col(name)["multiplier"], options.get("most", 2), F.col(id), F.col(name)["draw"])
    return taken.withColumn("copies", copies).where("copies > 0").drop(name)
