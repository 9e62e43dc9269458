"""Find phrases of two or three words that stand together more often than their parts explain.

Every word of a text begins a suffix, cut after three words. Suffixes are split by their first
words (the prefix) into groups that fit in memory, and each group's suffix tree is built alone:
its leaves hold how often a suffix occurs, and the total below a node is the count of its phrase.

One word is prefix enough unless it alone would fill a group. Then the next word is added, and
the third if that one is as frequent. A phrase is no more frequent than its rarest word, so each
prefix stays below ``GROUP`` suffixes or is one leaf. Tasks merge equal suffixes of their input and
send a group its branches with the words it needs once, so a frequent phrase travels as a count.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.divergence import word_texts
from tripwise.llm.tables import column, saved
from tripwise.llm.words import mix, pieces, read_words

# Suffixes that one group holds in memory; about 100 bytes each while its tree is built.
GROUP = 1_000_000
# Bytes of text that a task reads at once; the more, the more equal suffixes it merges.
PIECE = 6 << 20
_BREAKS = np.array([b in b".,;:!?\n\x0b\x0c\r" for b in range(256)])
_WORD = ~_BREAKS & np.array([b not in b" \t" for b in range(256)])
_BRANCHES = "lang string, group int, words binary, suffixes binary"
_SCORE = "cast(1000000 AS decimal(7, 0)) * cast(a AS decimal(15, 0)) * cast(a AS decimal(15, 0)) div (cast({l} AS decimal(15, 0)) * cast({r} AS decimal(15, 0)))"


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for piece in pieces(batches, limit=PIECE):
        langs = piece.column("lang").dictionary_encode()
        of = langs.indices.to_numpy()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            yield lang, piece.column("text").take(pa.array(np.flatnonzero(of == code)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, texts in _by_language(batches):
        words = read_words(texts, _WORD, lower=True)
        ids, first, counts = np.unique(words.hash, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(ids), pa.string()), pa.array(ids.view(np.int64)), word_texts(words, first), pa.array(counts)],
                                         ["lang", "id", "word", "n"])


def _numbered(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row of the columns, all below 2**32, first stands, and the number of each row."""
    key = columns[0].astype(np.uint64)
    for other in columns[1:]:
        _, key = np.unique(key, return_inverse=True)
        key = key.astype(np.uint64) << np.uint64(32) | other.astype(np.uint64)
    _, first, number = np.unique(key, return_index=True, return_inverse=True)
    return first, number


def branches(texts: pa.Array, frequent: np.ndarray, groups: int) -> Iterator[tuple[int, bytes, bytes]]:
    """The suffixes of these texts by group: its words, and a row (three words, count) for each suffix.

    A word is given by its place among the group's words plus one; 0 stands for none. Suffixes
    of one word are left out. ``frequent`` holds the sorted hashes of words too frequent to be a prefix.
    """
    words = read_words(texts, _WORD, lower=True)
    if len(words.hash) < 2:
        return
    breaks = np.searchsorted(np.flatnonzero(_BREAKS[words.data]), words.start)  # those before each word
    joined = (words.text[1:] == words.text[:-1]) & (breaks[1:] == breaks[:-1])
    known, ids = np.unique(words.hash, return_inverse=True)
    ids = (ids + 1).astype(np.uint32)
    at = np.flatnonzero(joined)
    third = np.where(np.append(joined[1:], False)[at], np.append(ids[2:], 0)[at], 0)
    suffixes = np.stack([ids[at], ids[at + 1], third])
    first, number = _numbered(*suffixes)
    suffixes = np.concatenate([suffixes[:, first], np.bincount(number)[None].astype(np.uint32)])

    hot = np.append(False, np.isin(known, frequent))
    values = np.append(np.uint64(0), known)
    prefix = values[suffixes[0]]
    deeper = hot[suffixes[0]]
    prefix = np.where(deeper, mix(prefix + values[suffixes[1]]), prefix)
    deeper &= hot[suffixes[1]]
    prefix = np.where(deeper, mix(prefix + values[suffixes[2]]), prefix)
    group = (mix(prefix) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        if len(part):
            used, local = np.unique(suffixes[:3, part], return_inverse=True)
            shift = int(used[0] != 0)  # without short suffixes the place 0 stays free all the same
            rows = np.concatenate([local.reshape(3, -1) + shift, suffixes[3:, part]]).astype("<u4")
            yield int(group[part[0]]), values[used[1 - shift :]].astype("<u8").tobytes(), rows.tobytes()


def _grow(table: pa.Table, frequent: np.ndarray, least: int) -> pa.Table:
    """Build the suffix tree of a group; returns its phrases with at least ``least`` occurrences.

    Phrases of two frequent words are returned in any case: other groups may hold the rest of them.
    """
    parts, every = [], np.unique(np.concatenate([np.frombuffer(w.as_py(), "<u8") for w in table.column("words")]))
    for words, rows in zip(table.column("words"), table.column("suffixes"), strict=True):
        place = np.append(0, np.searchsorted(every, np.frombuffer(words.as_py(), "<u8")) + 1).astype(np.uint32)
        one, two, three, count = np.frombuffer(rows.as_py(), "<u4").reshape(4, -1)
        parts.append(np.stack([place[one], place[two], place[three], count]))
    one, two, three, count = np.concatenate(parts, axis=1)
    first, leaf = _numbered(one, two, three)
    leaves = np.bincount(leaf, weights=count).astype(np.int64)
    one, two, three = one[first], two[first], three[first]
    node, of = _numbered(one, two)
    totals = np.bincount(of, weights=leaves).astype(np.int64)

    hot = np.append(False, np.isin(every, frequent))
    inner = node[(totals >= least) | (hot[one[node]] & hot[two[node]])]
    outer = np.flatnonzero((leaves >= least) & (three > 0))
    values = np.append(np.uint64(0), every).view(np.int64)
    chosen = np.append(inner, outer)
    return pa.table([
        pa.array([table.column("lang")[0].as_py()] * len(chosen), pa.string()), pa.array(values[one[chosen]]), pa.array(values[two[chosen]]),
        pa.array(values[three[chosen]], mask=np.arange(len(chosen)) < len(inner)), pa.array(np.append(totals[of[inner]], leaves[outer]))],
        ["lang", "one", "two", "three", "a"])


def count_phrases(docs: DataFrame, least: int = 10, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Words with their counts, and the phrases of two and three words that occur ``least`` times or more.

    The tables are (lang, id, word, n) and (lang, one, two, three, a); ``three`` is null in phrases of two.
    """
    spark = docs.sparkSession
    read = docs.select(F.coalesce(column(lang), F.lit("und")).alias("lang"), F.coalesce(column(text), F.lit("")).alias("text"))
    found = read.mapInArrow(_count_words, "lang string, id long, word string, n long")
    words = saved(found.groupBy("lang", "id", "word").agg(F.sum("n").alias("n")), "words")
    groups = max(-(-(words.agg(F.sum("n")).first()[0] or 0) // GROUP), 1)
    # at most one word for each GROUP words of the corpus
    frequent = np.sort(np.array([r.id for r in words.filter(F.col("n") > GROUP).select("id").distinct().collect()], np.int64).view(np.uint64))
    known = spark.sparkContext.broadcast(frequent)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, texts in _by_language(batches):
            for group, used, suffixes in branches(texts, known.value, groups):
                yield pa.RecordBatch.from_arrays([pa.array([language]), pa.array([group], pa.int32()), pa.array([used], pa.binary()), pa.array([suffixes], pa.binary())],
                                                 ["lang", "group", "words", "suffixes"])

    grown = read.mapInArrow(split, _BRANCHES).groupBy("lang", "group").applyInArrow(
        lambda table: _grow(table, known.value, least), "lang string, one long, two long, three long, a long")
    phrases = grown.groupBy("lang", "one", "two", "three").agg(F.sum("a").alias("a")).filter(F.col("a") >= least)
    return words, saved(phrases, "phrases")


def mine_phrases(docs: DataFrame, least: int = 10, best: int = 2000, covered: int = 50, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are cut at punctuation and line ends, A-Z become lower case, and words stand between
    spaces or tabs. A phrase of two or three words with at least ``least`` occurrences ``a`` is cut in
    two parts, which occur ``l`` and ``r`` times, where a * a / (l * r) is lowest (the first such place).
    This, in whole millionths, is its score. Phrases of two go if one of three that contains them has
    at least ``covered`` percent of their occurrences. ``n`` counts all words of the language.

    Order: score and occurrences falling, then the phrase. A null language is ``und``, a null text
    empty. Rows that repeat all count. An empty table gives no rows.
    """
    words, phrases = count_phrases(docs, least, text, lang)
    known = words.filter(F.col("n") >= least)
    first, second = (known.select("lang", F.col("id").alias(c), F.col("word").alias(f"word_{c}"), F.col("n").alias(f"n_{c}")) for c in ("one", "two"))
    pairs = saved(phrases.filter("three IS NULL").drop("three").join(first, ["lang", "one"]).join(second, ["lang", "two"]), "pairs")

    left = pairs.select("lang", "one", "two", "word_one", "word_two", F.col("n_one").alias("l1"), F.col("a").alias("l2"))
    right = pairs.select("lang", F.col("one").alias("two"), F.col("two").alias("three"), F.col("word_two").alias("word_three"), F.col("a").alias("r1"), F.col("n_two").alias("r2"))
    triples = saved(phrases.filter("three IS NOT NULL").join(left, ["lang", "one", "two"]).join(right, ["lang", "two", "three"]), "triples")

    inside = triples.select("lang", "a", F.explode(F.array(F.struct("one", "two"), F.struct(F.col("two").alias("one"), F.col("three").alias("two")))).alias("pair"))
    longer = inside.groupBy("lang", "pair.one", "pair.two").agg(F.max("a").alias("longer"))
    alone = pairs.join(longer, ["lang", "one", "two"], "left").filter(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))

    score = lambda l, r: F.expr(_SCORE.format(l=l, r=r))
    of_two = alone.select("lang", F.concat_ws(" ", "word_one", "word_two").alias("phrase"), "a", F.col("n_one").alias("l"), F.col("n_two").alias("r"), score("n_one", "n_two").alias("score"))
    cut = triples.withColumns({"s1": score("l1", "r1"), "s2": score("l2", "r2")})
    early = F.col("s1") <= F.col("s2")
    of_three = cut.select("lang", F.concat_ws(" ", "word_one", "word_two", "word_three").alias("phrase"), "a", F.when(early, F.col("l1")).otherwise(F.col("l2")).alias("l"),
                          F.when(early, F.col("r1")).otherwise(F.col("r2")).alias("r"), F.least("s1", "s2").alias("score"))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = of_two.unionByName(of_three).withColumn("rank", rank).filter(F.col("rank") <= best)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
