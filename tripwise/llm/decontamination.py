"""Find benchmark passages in documents through suffix arrays.

A task turns its documents into suffix arrays: the places of the text in the order of the
words that follow, known there to a depth of 1, 2, 4 and 8 words by doubling. Only places
whose words occur in the benchmark are listed, as others can't match. Each window of an item
is then found by binary search, as a range of places, so repeated words make no pairs. How long
matches are is read from one more suffix array, of the hit words and the items found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.tables import column, unused
from tripwise.llm.words import ALPHANUMERIC, pieces, read_words

# Bytes of benchmark text that one pass holds in each task. A larger benchmark takes more passes.
BLOCK = 32 << 20


class Items(NamedTuple):
    """Benchmark items as one run of word numbers, 0 between two items."""

    names: list[str]
    vocabulary: np.ndarray
    words: np.ndarray
    start: np.ndarray
    length: np.ndarray


def _numbered(texts: pa.Array, vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers with a 0 after each text, the vocabulary, and where each text starts and how long it is."""
    words = read_words(texts, ALPHANUMERIC, lower=True)
    if vocabulary is None:
        vocabulary = np.unique(words.hash)
    at = np.searchsorted(vocabulary, words.hash)
    known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == words.hash if len(vocabulary) else np.zeros(len(at), bool)
    out = np.zeros(len(at) + len(words.counts), np.int64)
    out[np.arange(len(at)) + words.text] = np.where(known, at + 1, 0)
    return out, vocabulary, words.bounds[:-1] + np.arange(len(words.counts)), words.counts


class SuffixArray:
    """Places of a text in the order of what follows them, to a depth of 1, 2, 4, ... words.

    ``ranks[d][i]`` numbers the 2**d words from i on (0 where one is unknown) as in ``keys[d]``.
    """

    def __init__(self, words: np.ndarray, depth: int):
        self.ranks, self.keys = [words], [np.zeros(0, np.int64)]
        for d in range(depth):
            ranks = self.ranks[-1]
            ahead = np.zeros(len(ranks), np.int64)
            ahead[: max(len(ranks) - (1 << d), 0)] = ranks[1 << d :]
            at = np.flatnonzero((ranks > 0) & (ahead > 0))
            keys, inverse = np.unique(ranks[at] << 32 | ahead[at], return_inverse=True)
            deeper = np.zeros(len(ranks), np.int64)
            deeper[at] = inverse + 1
            self.ranks.append(deeper)
            self.keys.append(keys)

    def ranks_of(self, words: np.ndarray) -> list[np.ndarray]:
        """The ranks, by depth, that the places of another run of words would have; 0 if absent."""
        out = [words]
        for d, keys in enumerate(self.keys[1:]):
            ranks, ahead = out[-1], np.zeros(len(words), np.int64)
            ahead[: max(len(words) - (1 << d), 0)] = ranks[1 << d :]
            wanted = ranks << 32 | ahead
            at = np.searchsorted(keys, wanted)
            found = (ranks > 0) & (ahead > 0) & (at < len(keys))
            found[found] = keys[at[found]] == wanted[found]
            out.append(np.where(found, at + 1, 0))
        return out

    def search(self, others: list[np.ndarray], starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Places here ordered by the ``length`` words from each on, these words as a number, and
        the range of places (start, end) where the words from each start there stand.

        Two runs of the largest known depth, one from the start and one to the end, cover them.
        """
        d = min(length.bit_length(), len(self.ranks)) - 1
        shift, ranks = length - (1 << d), self.ranks[d]
        places = np.flatnonzero((ranks[: max(len(ranks) - shift, 0)] > 0) & (ranks[shift:] > 0))
        keys = ranks[places] << 32 | ranks[places + shift]
        order = np.argsort(keys, kind="stable")
        keys, wanted = keys[order], others[d][starts] << 32 | others[d][starts + shift]
        return places[order], keys, np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")


def _expanded(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of each range, and the index of the range that each is from."""
    count = high - low
    total = np.cumsum(count)
    return np.repeat(low - total + count, count) + np.arange(total[-1] if len(total) else 0), np.repeat(np.arange(len(low)), count)


def _covered(size: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges."""
    return np.cumsum(np.bincount(low, minlength=size + 1) - np.bincount(high, minlength=size + 1))[:size] > 0


def shared_runs(text: np.ndarray, items: np.ndarray, most: int) -> np.ndarray:
    """How many words from each place of ``text`` on stand in ``items`` too; 0 ends a run in both.

    No run in ``items`` is longer than ``most``. In the order of all suffixes, the one that
    agrees longest with a place is the nearest on either side.
    """
    words = np.concatenate([text, [0], items, [0]])
    levels = [words]
    for d in range(most.bit_length()):
        ahead = np.append(levels[-1][1 << d :], np.zeros(min(1 << d, len(words)), np.int64))
        levels.append(np.unique(levels[-1] << 32 | ahead, return_inverse=True)[1])
    order = np.argsort(levels[-1], kind="stable")
    at = np.arange(len(words))
    before = np.maximum.accumulate(np.where(order > len(text), at, -1))
    after = np.minimum.accumulate(np.where(order > len(text), at, len(words))[::-1])[::-1]
    ends = np.flatnonzero(words == 0)
    best = np.zeros(len(words), np.int64)
    for near in (before, after):
        one = np.flatnonzero((near >= 0) & (near < len(words)) & (order < len(text)))
        a, b = order[one], order[near[one]]
        same = np.zeros(len(a), np.int64)
        for d in range(len(levels) - 1, -1, -1):
            x, y = np.minimum(a + same, len(words) - 1), np.minimum(b + same, len(words) - 1)
            same += (levels[d][x] == levels[d][y]).astype(np.int64) << d
        best[a] = np.maximum(best[a], np.minimum(same, ends[np.searchsorted(ends, a)] - a))
    return best[: len(text)]


def _find(texts: pa.Array, items: Items, window: int) -> tuple[np.ndarray, list, list, list]:
    """Per text its number of words, the covered runs (start, end), the items found and the longest match."""
    words, _, begin, counts = _numbered(texts, items.vocabulary)
    suffixes = SuffixArray(words, window.bit_length() - 1)
    others = suffixes.ranks_of(items.words)
    text_of = lambda places: np.searchsorted(begin, places, "right") - 1
    hit, longest, found = np.zeros(len(words), bool), np.zeros(len(counts), np.int64), [np.zeros((2, 0), np.int64)]
    for n in np.unique(np.minimum(items.length, window)):
        if n:
            of = np.flatnonzero(np.minimum(items.length, window) == n)
            starts, item = _expanded(items.start[of], items.start[of] + items.length[of] - n + 1)
            places, keys, low, high = suffixes.search(others, starts, int(n))
            item, low, high = np.unique(np.stack([of[item], low, high])[:, low < high], axis=1)
            own = places[_covered(len(places), low, high)]
            hit |= _covered(len(words), own, own + n)
            longest[text_of(own)] = n  # lengths ascend
            once = np.flatnonzero(np.append(True, (np.diff(keys) != 0) | (np.diff(text_of(places)) != 0))[: len(places)])
            at, which = _expanded(np.searchsorted(once, low), np.searchsorted(once, high))
            found.append(np.unique(np.stack([text_of(places[once[at]]), item[which]]), axis=1))
    text, item = np.concatenate(found, axis=1)
    runs, names = [[] for _ in counts], [set() for _ in counts]
    for t, i in zip(text.tolist(), item.tolist(), strict=True):
        names[t].add(items.names[i])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
    for a, b in edges.reshape(-1, 2).tolist():
        t = int(text_of(a))
        runs[t].append({"start": a - int(begin[t]), "end": b - int(begin[t])})
    if (longest == window).any():
        some = np.unique(item)
        near = np.flatnonzero(hit | np.append(False, hit[:-1]))  # with the end of each run
        there, _ = _expanded(items.start[some], items.start[some] + items.length[some] + 1)
        shared = shared_runs(np.where(hit, words, 0)[near], items.words[there], int(items.length[some].max()))
        long = shared >= window
        np.maximum.at(longest, text_of(near[long]), shared[long])
    return counts, runs, [sorted(n) for n in names], longest.tolist()


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20, text: str = "text",
                       item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Add what each document has of the benchmark.

    A document's words are hit if they lie in a run of ``window`` words of an item, or in a
    whole item that is shorter. New columns: ``n_words``, ``n_hit``, ``hits`` (runs of hit
    words, ends exclusive), ``items`` (ids as text, sorted), ``longest_match`` (words) and
    ``contaminated`` (one word in ``one_in`` is hit, and one at all). Null and empty
    texts have no words and no hits, and such items none to find. Rows that repeat are treated
    alike. Columns of ``docs`` with one of the new names are replaced.
    """
    new = "n_words long, hits array<struct<start:int,end:int>>, items array<string>, longest_match int"
    names = ["n_words", "n_hit", "hits", "items", "longest_match", "contaminated"]
    state, whole = unused(docs, "_state"), unused(docs, "_whole")
    kept = docs.select(*[column(c) for c in docs.columns if c.lower() not in names], F.coalesce(column(text), F.lit("")).alias(whole))
    kept = kept.withColumn(state, F.lit(None).cast(f"struct<{new}>"))
    for block in _blocks(benchmark, item_text, item_id):
        kept = _searched(kept, block, window, whole, state)
    lengths = F.transform(column(state)["hits"], lambda r: (r["end"] - r["start"]).cast("long"))
    hit = F.aggregate(lengths, F.lit(0).cast("long"), lambda a, x: a + x)
    out = kept.select(*[column(c) for c in kept.columns if c not in (state, whole)], column(state)["n_words"].alias("n_words"), hit.alias("n_hit"),
                      *[column(state)[c].alias(c) for c in ("hits", "items", "longest_match")])
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))


def _blocks(benchmark: DataFrame, text: str, item_id: str) -> Iterator[Items]:
    """The benchmark in parts of at most about ``BLOCK`` bytes; at least one part."""
    held, size, some = [], 0, False
    for row in benchmark.select(column(item_id).cast("string").alias("i"), column(text).alias("t")).toLocalIterator():
        if row.t:
            held.append(row)
            size += len(row.t.encode())
        if size >= BLOCK:
            yield _items(held)
            held, size, some = [], 0, True
    if held or not some:
        yield _items(held)


def _items(rows: list) -> Items:
    words, vocabulary, start, length = _numbered(pa.array([r.t for r in rows], pa.string()))
    return Items([str(r.i) for r in rows], vocabulary, words, start, length)


def _searched(docs: DataFrame, items: Items, window: int, text: str, state: str) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(tuple(items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Items(*sent.value)
        for piece in pieces(batches, text):
            counts, runs, names, longest = _find(piece.column(text), block, window)
            old = piece.column(state)
            rows = []
            for i, n in enumerate(counts):
                row = {"n_words": int(n), "hits": runs[i], "items": names[i], "longest_match": longest[i]}
                if old[i].is_valid:
                    row = _merged(old[i].as_py(), row)
                rows.append(row)
            yield piece.set_column(piece.schema.get_field_index(state), piece.schema.field(state), pa.array(rows, old.type))

    return docs.mapInArrow(search, docs.schema)


def _merged(a: dict, b: dict) -> dict:
    """The findings of two parts of the benchmark in one document."""
    runs: list[dict] = []
    for r in sorted(a["hits"] + b["hits"], key=lambda r: r["start"]):
        if runs and r["start"] <= runs[-1]["end"]:
            runs[-1] = {"start": runs[-1]["start"], "end": max(runs[-1]["end"], r["end"])}
        else:
            runs.append(r)
    return {"n_words": a["n_words"], "hits": runs, "items": sorted({*a["items"], *b["items"]}), "longest_match": max(a["longest_match"], b["longest_match"])}
