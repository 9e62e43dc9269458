"""Mix sources to target weights by repeating documents.

Words are summed per source, targets become repetition rates, and each document is taken
floor(rate) times plus once more with the probability of the remaining fraction. The draw
comes from a hash of the document's id, so reruns agree. A few long documents could still carry
a source far from its target; the draw that separates taken from left documents is therefore
set, near the fraction, where the words taken come nearest to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.tables import column, saved, unused

# Draws are whole numbers below this.
DRAWS = 1 << 12


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    gaps = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]++", "\u0001")
    return F.length(F.translate(gaps, " \t\n\u000b\u000c\r", "")).cast("long")


def source_targets(totals: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to rows of (source_size, weight).

    Targets share ``share`` times all words by weight. One that passes ``most`` times its
    source's words stops there, and the excess is shared again by weight among the others.
    Every step is one aggregation over the sources; at most all sources stop.
    """
    limit = most * F.col("source_size")
    level = None
    while True:
        stopped = F.lit(False) if level is None else F.col("weight") * F.lit(level) > limit
        total, full, open_weight, n = totals.agg(
            F.sum("source_size"), F.sum(F.when(stopped, limit)), F.sum(F.when(~stopped, F.col("weight"))), F.count_if(stopped)).first()
        if not total or not open_weight:
            break
        level, before = (share * total - (full or 0.0)) / open_weight, level
        if before is not None and level <= before:
            break
    return totals.withColumn("target", F.least(F.lit(level or 0.0) * F.col("weight"), limit).cast("double"))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 0,
                text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    Sources in order of code points, null last, take ``weights`` in turn. Documents without
    words have size 0. Rows that repeat are mixed alike. A column of ``docs`` with one of the
    new names is replaced. An empty table gives no rows.
    """
    names = ("size", "source_size", "target", "copies")
    size, own, draw, of = (unused(docs, n) for n in ("_size", "_source", "_draw", "_of"))
    sized = docs.withColumns({
        size: word_count(column(text)),
        own: F.struct(column(source).isNull(), F.coalesce(column(source), F.lit(""))),
        draw: F.pmod(F.xxhash64(column(key), F.lit(seed)), F.lit(DRAWS)),
    })
    drawn = saved(sized.groupBy(own, draw).agg(F.sum(size).alias("words")), "draws")  # at most DRAWS rows for each source
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    totals = drawn.groupBy(own).agg(F.sum("words").alias("source_size"))
    ranked = totals.withColumn("place", F.row_number().over(Window.orderBy(own))).withColumn("weight", turn)
    targets = source_targets(saved(ranked, "sources"), share, most)

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    missing = F.col("target") - F.floor(rate) * F.col("source_size")
    so_far = F.sum("words").over(Window.partitionBy(own).orderBy(draw))
    ends = drawn.join(targets, own).withColumn("end", F.struct(F.abs(so_far - missing).alias("off"), (F.col(draw) + 1).alias("draw")))
    none = F.struct(missing.alias("off"), F.lit(0).cast("long").alias("draw"))
    rates = saved(ends.groupBy(own).agg(F.struct(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.first(F.floor(rate)).alias("whole"),
        F.least(F.min("end"), F.first(none))["draw"].alias("below")).alias(of)), "rates")  # of known size, so documents of a large source stay where they are
    copies = F.col(f"{of}.whole") + (column(draw) < F.col(f"{of}.below")).cast("long")
    kept = [column(c) for c in docs.columns if c.lower() not in names]
    return sized.join(rates, own).select(*kept, column(size).alias("size"), F.col(f"{of}.source_size"), F.col(f"{of}.target"), copies.alias("copies"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes, numbered from 0 in ``copy``."""
    copies = F.sequence(F.lit(0), F.col("copies").cast("int") - 1)
    return mixed.filter("copies > 0").withColumn("copy", F.explode(copies)).drop("copies")
