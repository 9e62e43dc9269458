"""Drop lines that stand in many documents, such as menus, notices and footers.

Lines are exploded with their positions, normalised and hashed. Each hash is counted by distinct
documents, so a line that fills one document counts once. Lines of a frequent hash go from every
document but the last that has them, and the others are put together again by position.

Only hashes and positions are shuffled by line. A hash is 128 bits wide, so that even among 10**12
different lines hardly two share one. A line that a third of all documents hold is counted before
the shuffle; where its rows are matched with the frequent hashes, Spark splits them if it has to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.spans import bind
from tripwise.llm.tables import column, saved, unused

SPACES = " \t\n\u000b\u000c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """The text with only A-Z in lower case."""
    plain = F.octet_length(text) == F.char_length(text)  # here ``lower`` changes nothing else, and is faster
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def drop_repeated_lines(docs: DataFrame, shortest: int = 40, documents: int = 5, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text`` to every document.

    Lines are compared without white space at both ends and with A-Z in lower case. Those with
    at least ``shortest`` characters that stand in at least ``documents`` documents go, except
    from the document with the largest id that has them, which keeps all of its copies.

    A null or empty text is one empty line. Rows with one id count as one document, and rows
    without an id as the one before all others. Columns of ``docs`` with one of the new names are
    replaced. An empty table gives no rows.
    """
    new = ("n_lines", "n_dropped", "kept_text")
    own, same, gone = (unused(docs, name) for name in ("_own", "_same", "_gone"))
    content = F.coalesce(column(text), F.lit(""))
    told = docs.withColumns({own: F.coalesce(column(key).cast("long"), F.lit(-(2**63))), same: F.xxhash64(content)})

    exploded = told.select(F.col(own).alias("own"), F.col(same).alias("same"), F.posexplode(F.split(content, "\n", -1)).alias("place", "line"))
    trimmed = exploded.withColumn("line", F.btrim("line", F.lit(SPACES))).filter(F.char_length("line") >= shortest)
    normal = trimmed.withColumn("line", lower_ascii(F.col("line")))
    hashed = normal.select("own", "same", "place", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))

    counted = hashed.groupBy("a", "b").agg(F.count_distinct("own").alias("documents"), F.max("own").alias("keeper"))
    frequent = saved(counted.filter(F.col("documents") >= documents).select("a", "b", "keeper"), "frequent-lines")
    found = hashed.join(frequent, ["a", "b"]).filter(F.col("own") < F.col("keeper"))
    dropped = saved(found.groupBy(F.col("own").alias(own), F.col("same").alias(same)).agg(F.collect_set("place").alias(gone)), "dropped-lines")

    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
        joined = F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")
        return F.struct(F.size(lines).cast("long").alias("lines"), F.size(places).cast("long").alias("left"), joined.alias("text"))

    whole = F.struct((F.length(content) - F.length(F.replace(content, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("lines"),
                     F.lit(None).cast("long").alias("left"), content.alias("text"))
    rebuilt = told.join(dropped, [own, same], "left").withColumn(
        gone, F.when(F.col(gone).isNull(), whole).otherwise(bind(F.split(content, "\n", -1), kept)))
    names = [column(c) for c in docs.columns if c.lower() not in new]
    left = F.coalesce(F.col(f"{gone}.left"), F.col(f"{gone}.lines"))
    return rebuilt.select(*names, F.col(f"{gone}.lines").alias("n_lines"), (F.col(f"{gone}.lines") - left).alias("n_dropped"), F.col(f"{gone}.text").alias("kept_text"))
