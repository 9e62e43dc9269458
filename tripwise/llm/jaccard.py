"""Link documents whose sets of word shingles are similar, with tries of ordered sets.

All shingles have one global order, rare ones first. Two similar sets share one of their first
shingles, so only sets that do are compared. There, the sets that one set is compared with form
a trie: they are walked together as long as they agree, share the overlap counted so far, and a
subtree ends where the words left can't reach the overlap that similarity asks for.

Equal sets count once. Of the sets behind one shingle, all are first compared with two of them
and grouped by the links found; one of the two has the fewest rarer shingles, as the original
of near copies does. Then every pair whose sets are still in different groups is compared, so
no link between groups is lost and a large group of near copies stays linear. A pair is built
where the two sets first meet, not again at each shingle that follows on the same branch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripwise.llm.components import connected_components
from tripwise.llm.tables import column, saved
from tripwise.llm.words import mix, ngrams, pieces, read_words

# Shingles are counted in this many slots for their order; fixed, so tasks can hold the counts.
SLOTS = 1 << 22
_CHUNK = 1 << 15
# Sets compared with one other set in one trie.
TRIE = 256
# Shared shingles before one that are looked at for an earlier meeting of two sets.
BEFORE = 8
# Bits of the small and the large bitmap of a set.
SMALL, LARGE = 256, 2048
_MAPS = [f"m{k}" for k in range(SMALL // 64)]


def _shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of all texts, and where each text's begin. A shorter text is one shingle."""
    words = read_words(texts, lower=True)
    counts = words.counts
    size = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    bounds = np.append(0, np.cumsum(size))
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], size)
    padded = np.append(words.hash, np.zeros(n, np.uint64))
    out = ngrams(padded, n)[at]
    for t in np.flatnonzero((counts > 0) & (counts < n)):
        out[bounds[t]] = ngrams(words.hash[words.bounds[t] : words.bounds[t + 1]], int(counts[t]))[0] ^ np.uint64(counts[t])
    return out, bounds


def shingle_order(docs: DataFrame, n: int) -> np.ndarray:
    """How common the shingles of each slot are, from 0 to 63, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for piece in pieces(batches):
            total += np.bincount((_shingles(piece.column("text"), n)[0] % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        chunks = [c.astype(np.uint16 if total.max() < 1 << 16 else np.int64).tobytes() for c in np.split(total, SLOTS // _CHUNK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(chunks)), pa.int32()), pa.array(chunks, pa.binary())], ["chunk", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(_CHUNK, np.int64)
        for counts in table.column("counts").to_pylist():
            total += np.frombuffer(counts, np.uint16 if len(counts) == 2 * _CHUNK else np.int64)
        level = np.minimum(2 * np.log2(np.maximum(total, 1)), 63).astype(np.uint8)
        return pa.table([table.column("chunk")[:1], pa.array([level.tobytes()], pa.binary())], ["chunk", "counts"])

    counted = docs.select("text").mapInArrow(count, "chunk int, counts binary").groupBy("chunk").applyInArrow(add, "chunk int, counts binary")
    levels = np.zeros(SLOTS, np.uint8)
    for row in counted.collect():  # one byte for each slot
        levels[row.chunk * _CHUNK : (row.chunk + 1) * _CHUNK] = np.frombuffer(row.counts, np.uint8)
    return levels


def _sets(texts: pa.Array, n: int, levels: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as numbers whose order is the global one."""
    hashes, bounds = _shingles(texts, n)
    level = levels[(hashes % np.uint64(SLOTS)).astype(np.int64)].astype(np.uint64)
    ordered = level << np.uint64(58) | hashes >> np.uint64(6)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        yield np.unique(ordered[a:b])


def _identity(own: np.ndarray) -> int:
    return int(mix(np.array([mix(own).sum(dtype=np.uint64) + np.uint64(len(own))], np.uint64)).view(np.int64)[0])


def _bitmap(own: np.ndarray, size: int) -> np.ndarray:
    """Bits, each the parity of the shingles that fall on it: differing bits never outnumber differing shingles."""
    return np.packbits((np.bincount((mix(own) % np.uint64(size)).astype(np.int64), minlength=size) & 1).astype(np.uint8)).view(np.int64)


def _required(a: int, b: int, percent: int) -> int:
    """The least overlap of two sets of these sizes whose similarity is high enough."""
    return -(-percent * (a + b) // (100 + percent))


def similar_in_trie(own: np.ndarray, others: list[bytes], percent: int) -> list[int]:
    """Which of ``others`` are similar to ``own``. Sets are ascending numbers, in ``others`` as big-endian bytes."""
    order = sorted(range(len(others)), key=others.__getitem__)
    sets = [np.frombuffer(others[i], ">u8") for i in order]
    found, todo = [], [(0, len(sets), 0, 0)]
    while todo:
        low, high, depth, overlap = todo.pop()
        first, last = sets[low], sets[high - 1]
        shared = min(len(first), len(last))
        differ = np.flatnonzero(first[depth:shared] != last[depth:shared])
        end = depth + int(differ[0]) if len(differ) else shared
        edge = first[depth:end].astype(np.uint64)
        at = np.minimum(np.searchsorted(own, edge), len(own) - 1)
        overlap += int((own[at] == edge).sum())
        left = len(own) - int(np.searchsorted(own, edge[-1], "right")) if len(edge) else len(own)
        alive = [k for k in range(low, high) if overlap + min(left, len(sets[k]) - end) >= _required(len(own), len(sets[k]), percent)]
        if not alive:
            continue
        while low < high and len(sets[low]) == end:
            if low in alive:
                found.append(order[low])
            low += 1
        while low < high:
            stop = low + 1
            while stop < high and sets[stop][end] == sets[low][end]:
                stop += 1
            todo.append((low, stop, end, overlap))
            low = stop
    return found


def link_documents(docs: DataFrame, shingle: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Rows (key, n_shingles, component_id): the smallest key that each document can reach by links.

    Two documents link if ``100 * intersection >= percent * union`` of their distinct shingles
    of ``shingle`` words, A-Z in lower case. A text with fewer words is one shingle. Null and
    empty texts have none and link with nothing. Rows that repeat link with each other. An
    empty table gives no rows.
    """
    own = docs.select(column(key).alias("key"), F.coalesce(column(text), F.lit("")).alias("text"))
    levels = docs.sparkSession.sparkContext.broadcast(shingle_order(own, shingle))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            sets = list(_sets(piece.column("text"), shingle, levels.value))
            small = np.array([_bitmap(s, SMALL) for s in sets], np.int64).reshape(-1, len(_MAPS))
            yield pa.RecordBatch.from_arrays([
                piece.column("key"), pa.array([len(s) for s in sets], pa.int64()), pa.array([_identity(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([_bitmap(s, LARGE) for s in sets], pa.list_(pa.int64())), *[pa.array(m) for m in small.T]], ["key", "n", "id", "map", *_MAPS])

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            seen, out = set(), []
            for s in _sets(piece.column("text"), shingle, levels.value):
                if len(s) and (i := _identity(s)) not in seen:
                    seen.add(i)
                    size = len(s) - -(-percent * len(s) // 100) + 1
                    out.append((s[:size].view(np.int64), i, len(s)))
            sizes = [len(s) for s, _, _ in out]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([s for s, _, _ in out]) if out else [], pa.int64()), pa.array(np.repeat(np.array([i for _, i, _ in out], np.int64), sizes)),
                pa.array(np.repeat(np.array([n for _, _, n in out], np.int32), sizes)),
                pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in sizes]) if out else [], pa.int32())], ["token", "id", "n", "at"])

    fields = "n long, id long, map array<long>, " + ", ".join(f"{m} long" for m in _MAPS)
    measured = saved(own.mapInArrow(measure, StructType(own.select("key").schema.fields + StructType.fromDDL(fields).fields)), "measured")
    members = measured.select("key", "n", "id")
    sets = saved(measured.filter("n > 0").groupBy("id").agg(F.min("key").alias("key"), *[F.first(c).alias(c) for c in ("n", "map", *_MAPS)]), "sets")

    of_token = Window.partitionBy("token")
    listed = own.mapInArrow(starts, "token long, id long, n int, at int").withColumns({"low": F.min("id").over(of_token), "high": F.max("id").over(of_token)})
    listed = listed.filter("low != high").drop("low", "high")  # shingles of one set link nothing
    alike = Window.partitionBy("token", F.floor(F.log("n") * 5))  # sets of about the same size
    listed = saved(listed.withColumns({"low": F.min_by("id", F.struct("at", "id")).over(alike), "high": F.max("id").over(alike)}).distinct(), "postings")

    def similar(pairs: DataFrame) -> DataFrame:
        return _verified(_may_match(pairs, sets, percent), own, sets, lambda texts: _sets(texts, shingle, levels.value), percent)

    stars = listed.select("id", F.explode(F.array("low", "high")).alias("with")).filter("id != with")
    stars = saved(stars.select(F.greatest("id", "with").alias("a"), F.least("id", "with").alias("b")).distinct(), "stars")
    groups = connected_components(similar(stars))

    placed = listed.select("token", "id", "n", "at").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = placed.withColumns({"least": F.min("component").over(of_token), "most": F.max("component").over(of_token)}).filter("least != most").drop("least", "most")
    earlier = Window.partitionBy("id").orderBy("at").rowsBetween(-BEFORE, -1)
    placed = saved(placed.join(sets.select("id", *_MAPS), "id").withColumn("before", F.collect_list("token").over(earlier)), "open")
    x, y = placed.alias("x"), placed.alias("y")
    open_pairs = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.id") > F.col("y.id")) & (F.col("x.component") != F.col("y.component")) & _possible(percent)
                        & ~F.arrays_overlap("x.before", "y.before"))
    rest = open_pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    more = similar(saved(rest.join(stars, ["a", "b"], "left_anti"), "rest"))
    groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    joined = members.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
    smallest = joined.filter("n > 0").groupBy("group").agg(F.min("key").alias("component_id"))
    out = joined.join(smallest, "group", "left")
    return out.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))


def _possible(percent: int) -> Column:
    """Whether two sets that share a shingle can still be similar, by what is left behind it and by their bitmaps."""
    total = F.col("x.n") + F.col("y.n")
    left = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")) + F.least("x.at", "y.at")
    differ = sum(F.bit_count(F.col(f"x.{m}").bitwiseXOR(F.col(f"y.{m}"))) for m in _MAPS)
    return (left * (100 + percent) >= percent * total) & (differ * (100 + percent) <= (100 - percent) * total)


def _may_match(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sizes and bitmaps don't rule similarity out."""
    for maps in (_MAPS, ["map"]):
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("id").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("n", *maps)]), side)
        if maps == ["map"]:
            differ = F.aggregate(F.zip_with("a_map", "b_map", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
        else:
            differ = sum(F.bit_count(F.col(f"a_{m}").bitwiseXOR(F.col(f"b_{m}"))) for m in maps)
        total = F.col("a_n") + F.col("b_n")
        near = F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent
        pairs = pairs.filter(near & (differ * (100 + percent) <= (100 - percent) * total)).select("a", "b")
    return saved(pairs, "pairs")


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, sets_of: Callable[[pa.Array], Iterator[np.ndarray]], percent: int) -> DataFrame:
    """The pairs (a, b) of ids whose sets are similar. Each set is read from one of its documents."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    chosen = saved(sets.select("id", "key").join(ids, "id"), "chosen")

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            own = [(i, s) for i, s in zip(piece.column("id").to_pylist(), sets_of(piece.column("text")), strict=True) if len(s) and _identity(s) == i]  # keys may repeat
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in own], pa.int64()), pa.array([s.astype(">u8").tobytes() for _, s in own], pa.binary())], ["id", "set"])

    full = saved(docs.join(chosen, "key").select("id", "text").mapInArrow(store, "id long, set binary"), "members")
    parts = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / TRIE).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("a"), F.col("parts")).cast("int").alias("part")
    others = pairs.join(parts, "b").select("b", part, "a").join(full.select(F.col("id").alias("a"), "set"), "a")
    ones = parts.select("b", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).join(full.select(F.col("id").alias("b"), "set"), "b")
    ones = ones.select(*[F.col(c).alias(c) for c in ("b", "part", "set")])

    def compare(one: pa.Table, many: pa.Table) -> pa.Table:
        found: list[int] = []
        if one.num_rows and many.num_rows:
            found = similar_in_trie(np.frombuffer(one.column("set")[0].as_py(), ">u8").astype(np.uint64), many.column("set").to_pylist(), percent)
        return pa.table([many.column("a").take(pa.array(found, pa.int64())), many.column("b").take(pa.array(found, pa.int64()))], ["a", "b"])

    return saved(ones.groupBy("b", "part").cogroup(others.groupBy("b", "part")).applyInArrow(compare, "a long, b long"), "links")
