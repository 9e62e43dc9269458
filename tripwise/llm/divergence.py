"""Audit how the words of each source of a language differ from those of the others.

Each source's counts of a language's terms form a segment tree over the term ids. Equal subtrees,
of one source or of several, are one node. Two trees are compared by walking both at once from
the root. Nodes that meet more than once, at any place, are walked and priced once, and the
price is multiplied. Terms are ordered by frequency, so that rare ones, whose counts repeat
most, lie side by side.

The tree of a large vocabulary is cut into subtrees of at most ``CELLS`` counts over all sources,
and Spark adds up what they cost. Words are counted within each task before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.tables import column, saved
from tripwise.llm.words import Words, pieces, read_words

LETTERS = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
CELLS = 1 << 18
# Shares are whole numbers of this unit, which is the product of the two factors below.
UNIT = 1_000_000_000
_FACTORS = 32_000, 31_250


def word_texts(words: Words, at: np.ndarray) -> pa.Array:
    """The words at these places as Arrow strings."""
    size = words.end[at] - words.start[at]
    ends = np.cumsum(size)
    taken = np.repeat(words.start[at] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
    offsets = np.append(0, ends).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(words.data[taken]))).cast(pa.string())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per piece of the input: language, source, term, its occurrences and the documents with it."""
    for piece in pieces(batches):
        words = read_words(piece.column("text"), LETTERS, lower=True)
        if not len(words.hash):
            continue
        lang, source = (piece.column(c).dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        _, first, term = np.unique(words.hash, return_index=True, return_inverse=True)
        held, times = np.unique(term * piece.num_rows + words.text, return_counts=True)  # once for each term of a document
        of_doc = group[held % piece.num_rows] * len(first) + held // piece.num_rows
        key, inverse = np.unique(of_doc, return_inverse=True)
        owner = key // len(first)
        yield pa.RecordBatch.from_arrays([
            lang.dictionary.take(pa.array(owner // len(source.dictionary))), source.dictionary.take(pa.array(owner % len(source.dictionary))),
            word_texts(words, first[key % len(first)]),
            pa.array(np.bincount(inverse, weights=times).astype(np.int64)), pa.array(np.bincount(inverse).astype(np.int64))],
            ["lang", "source", "term", "n", "documents"])


def _shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (count + 2) / total), exact for totals up to 2 * 10**14."""
    high = (count + 2) * _FACTORS[0]
    return 1 + high // total * _FACTORS[1] + high % total * _FACTORS[1] // total


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def share_trees(counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Trees over the rows of ``counts``, with equal subtrees as one node.

    Returns the root of each row, the children of each node by level from the roots down, and
    the counts that the nodes of the lowest level stand for. Rows are filled up with -1.
    """
    width = 1 << max(counts.shape[1] - 1, 0).bit_length()
    filled = np.pad(counts, ((0, 0), (0, width - counts.shape[1])), constant_values=-1)
    leaves, nodes = np.unique(filled, return_inverse=True)
    nodes, levels = nodes.reshape(filled.shape), []
    while nodes.shape[1] > 1:
        most = int(nodes.max()) + 1
        pairs, inverse = np.unique(nodes[:, ::2] * most + nodes[:, 1::2], return_inverse=True)
        levels.append(np.stack([pairs // most, pairs % most], axis=1))
        nodes = inverse.reshape(len(counts), -1)
    return nodes[:, 0], levels[::-1], leaves


def price_pairs(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The summed divergence of every two rows of ``counts``, which has a column for each term."""
    roots, levels, leaves = share_trees(counts)
    out = np.zeros((len(counts), len(counts)), np.int64)
    for one in range(len(counts) - 1):
        other, left, right = np.arange(one + 1, len(counts)), np.full(len(counts) - one - 1, roots[one]), roots[one + 1 :]
        times = np.ones(len(other), np.int64)
        for children in levels:
            other, times = np.tile(other, 2), np.tile(times, 2)
            left, right = children[left].T.ravel(), children[right].T.ravel()
            most = int(max(left.max(), right.max())) + 1
            met, inverse = np.unique((other * most + left) * most + right, return_inverse=True)
            total = np.zeros(len(met), np.int64)
            np.add.at(total, inverse, times)
            other, left, right, times = met // most // most, met // most % most, met % most, total
        real = leaves[left] >= 0
        other, left, right, times = other[real], leaves[left[real]], leaves[right[real]], times[real]
        value = _divergence(_shares(left, totals[one]), _shares(right, totals[other])) * times
        np.add.at(out[one], other, value)
    return out + out.T


def _price_block(counts: pa.Table, sources: pa.Table) -> pa.Table:
    """What one block of terms adds to the divergence of each two sources of its language."""
    sources = sources.sort_by("source")
    names = sources.column("source").combine_chunks()
    totals = sources.column("total").to_numpy()
    if counts.num_rows:
        terms = counts.select(["term", "everywhere"]).group_by("term").aggregate([("everywhere", "max")])
        terms = terms.sort_by([("everywhere_max", "descending"), ("term", "ascending")]).column("term").combine_chunks()
        table = np.zeros((len(names), len(terms)), np.int64)
        row, at = (pc.index_in(counts.column(c), value_set=v).to_numpy() for c, v in (("source", names), ("term", terms)))
        table[row, at] = counts.column("n").to_numpy()
        values = price_pairs(table, totals)
    else:
        values = np.zeros((len(names), len(names)), np.int64)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.array([sources.column("lang")[0].as_py()] * len(one), pa.string()) if len(names) else pa.array([], pa.string())
    return pa.table([lang, names.take(pa.array(one)), names.take(pa.array(other)), pa.array(values[one, other])], ["lang", "source", "item", "value"])


def _share(count: str, total: str) -> Column:
    """As ``_shares``, in SQL."""
    return F.expr(f"1 + ({UNIT} * cast({count} + 2 AS decimal(19, 0))) div cast({total} AS decimal(19, 0))")


def audit_sources(docs: DataFrame, documents: int = 10, best: int = 10, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each source apart.

    A language keeps the terms (runs of letters, A-Z in lower case) that stand in at least
    ``documents`` of its documents. A source's share of a term is smoothed by adding 2 to each
    count. Two shares p and q diverge by (p - q)**2 / (p + q), in whole units of 10**-9.

    Rows with part ``pair`` give, for each source and ``item`` (another source of the language), the
    ``value`` summed over all kept terms. Rows with part ``term`` give the ``best`` terms that a source
    uses more than its language does. ``rank`` counts from 1 by falling value.

    Nulls count as empty text, so documents without a language or source form groups of their own.
    Rows that repeat all count. A language without kept terms has pairs of value 0; an empty table
    gives no rows.
    """
    read = docs.select(*[F.coalesce(column(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    found = read.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    counted = saved(found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term-counts")
    kept = counted.groupBy("lang", "term").agg(F.sum("n").alias("everywhere"), F.sum("documents").alias("documents")).filter(F.col("documents") >= documents)
    used = saved(counted.drop("documents").join(kept.drop("documents"), ["lang", "term"]), "kept-terms")

    groups = read.select("lang", "source").distinct()
    own = used.groupBy("lang", "source").agg(F.sum("n").alias("own"))
    of_lang = used.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("all"))
    of_lang = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(of_lang, "lang", "left").fillna(0)
    totals = groups.join(own, ["lang", "source"], "left").fillna(0).join(of_lang, "lang").select(
        "lang", "source", (F.col("own") + 2 * F.col("terms")).alias("total"), (F.col("all") + 2 * F.col("terms")).alias("lang_total"),
        F.greatest(F.ceil(F.col("terms") * F.col("sources") / CELLS), F.lit(1)).cast("int").alias("blocks"))
    totals = saved(totals, "source-totals")  # one row for each source of a language

    placed = used.join(totals, ["lang", "source"])
    blocks = placed.withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int")).select("lang", "block", "source", "term", "n", "everywhere")
    everyone = totals.select("lang", "source", "total", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    priced = blocks.groupBy("lang", "block").cogroup(everyone.groupBy("lang", "block")).applyInArrow(_price_block, "lang string, source string, item string, value long")
    pairs = priced.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    shares = placed.select("lang", "source", F.col("term").alias("item"), _share("n", "total").alias("p"), _share("everywhere", "lang_total").alias("q"))
    terms = shares.filter("p > q").select("lang", "source", "item", F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked = terms.withColumn("rank", rank).filter(F.col("rank") <= best).withColumn("part", F.lit("term")).select(*columns)
    return pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")).select(*columns).unionByName(ranked)
