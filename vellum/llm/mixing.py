"""Mix sources to target weights by repeating whole documents.

The words of each source are summed first. Each source then gets a share of all words by its
weight, and so a repetition rate: target words over its own words. A document is emitted
floor(rate) times, plus once more with probability equal to the fraction. The draws are seeded by
a hash, so a rerun emits the same rows, and spread evenly over documents ordered by size, so the
words that a source gives stay close to its target even when few documents hold most of them.

Null and empty texts have no words: they are planned with size 0 and emitted at their source's
rate. A source without any words has rate 0. A null source is a source of its own. Repeated rows
are documents of their own. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.session import cut_lineage

#: Up to this many sources, their rates are broadcast; beyond it Spark joins them by source.
BROADCAST_SOURCES = 100_000

#: About as many documents of a source are ordered together to spread their draws.
CELL_ROWS = 2_000


def n_words(text: Column) -> Column:
    """Number of maximal runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_rates(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_rate: float = 3.0) -> DataFrame:
    """One row per source: ``source, source_size, cells, target, rate``.

    Sources in code-point order, null last, take ``weights`` in turn, again and again. The
    targets share the corpus' total words by weight; none exceeds ``max_rate`` times its
    source's words, and what a capped source leaves is shared by the others by weight.
    The windows below run over one row per source, not over documents.
    """
    sizes = docs.groupBy("source").agg(F.sum(n_words(F.col("text"))).alias("source_size"),
                                         F.ceil(F.count("*") / CELL_ROWS).alias("cells"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = (sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
                .withColumn("cap", F.col("source_size") * F.lit(float(max_rate))))
    # Going up in cap per weight, a source is capped when the level of those not yet capped reaches it.
    every = Window.partitionBy()
    before = (Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    capped = weighted.withColumn("capped", level * F.col("weight") >= F.col("cap"))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(every), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(every)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(left * F.col("weight") / open_weight)
    return (capped.withColumn("target", target)
            .select("source", "source_size", "cells", "target",
                    F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_rate))))
                    .otherwise(0.0).alias("rate")))


def plan_copies(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_rate: float = 3.0,
                seed: int = 0, columns: list[str] | None = None) -> DataFrame:
    """Every document as ``doc`` with ``size, source_size, target, rate, copies``.

    ``doc`` holds the named ``columns``, or all of them.
    """
    rates = cut_lineage(source_rates(docs, weights, max_rate))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rows = docs.select(F.struct(*(columns or ["*"])).alias("doc"), n_words(F.col("text")).alias("size"), F.col("source").alias("of"),
                       F.xxhash64("doc_id", "text").alias("mark"))
    joined = (rows.join(rates, F.col("of").eqNullSafe(F.col("source")))
              .withColumn("cell", F.pmod("mark", "cells")))
    # The i-th document of a cell gets an extra copy when i * fraction + start passes a whole number.
    place = F.row_number().over(Window.partitionBy("source", "cell").orderBy("size", "mark"))
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source", "cell"), 11) * F.lit(2.0 ** -53)
    whole = F.floor("rate")
    fraction = F.col("rate") - whole
    extra = F.floor(place * fraction + start) - F.floor((place - 1) * fraction + start)
    return (joined.withColumn("copies", (whole + extra).cast("int"))
            .select("doc", "size", "source_size", "target", "rate", "copies"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_rate: float = 3.0,
                seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as its source's rate asks, with its own columns."""
    planned = plan_copies(docs, weights, max_rate, seed).where("copies > 0")
    return planned.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")).select("doc.*")
