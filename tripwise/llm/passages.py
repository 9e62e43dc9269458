"""Remove passages that occur in an earlier document, by parsing documents against indexed blocks.

Documents are dealt into blocks, and each block is indexed by its runs of ``window`` words. A
document is then parsed relative to all blocks: where a run also starts in a document with a
smaller id, a factor begins, and it grows as long as the following runs do too. Factors, cut
at these boundaries, are the duplicate spans.

The index of a block travels as sorted 64-bit hashes, stored as differences, and one entry
stands for all repeats of a run in the block. The answer is one bit per entry. A run takes
another for itself with a chance of (number of runs) / 2**64.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripwise.llm.tables import column, shuffle_partitions, unused
from tripwise.llm.words import Words, read_words, windows

_ENTRIES = "bucket int, block int, hashes binary, keys binary"
_ANSWERS = "block int, bucket int, earlier binary"


class Index(NamedTuple):
    """The distinct runs of a block in order of their hash, with the smallest document id of each."""

    words: Words
    at: np.ndarray
    inverse: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def _planes(values: np.ndarray) -> bytes:
    """Bytes of 64-bit values by significance: high bytes, mostly zero, lie together and compress."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _values(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _index(texts: pa.Array, keys: np.ndarray, window: int) -> Index:
    words = read_words(texts)
    at, found = windows(words, window)
    order = np.argsort(found)
    ordered = found[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]
    inverse = np.empty(len(found), np.int64)
    inverse[order] = np.cumsum(new) - 1
    begins = np.flatnonzero(new)
    owners = keys[words.text[at]]
    first = np.minimum.reduceat(owners[order], begins) if len(begins) else np.zeros(0, np.int64)
    return Index(words, at, inverse, ordered[begins], first)


def _bucket_ends(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket ends in sorted hashes; a bucket is a range of them."""
    return np.searchsorted((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets), "right")


def _columns(table: pa.Table, text: str, key: str) -> tuple[pa.Array, np.ndarray]:
    texts = table.column(text).cast(pa.large_string()).combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
    return texts, table.column(key).fill_null(np.iinfo(np.int64).min).to_numpy().astype(np.int64)


def remove_repeats(docs: DataFrame, window: int = 13, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed`` (runs of words, ends exclusive) and ``kept_text``.

    A word goes if it lies in a run of ``window`` words that also starts in a document with a
    smaller id; all of this is judged on the input. Kept words are joined by one space. Null
    and empty texts have no words and an empty kept text. Rows with the same id don't count as
    earlier than each other; a null id is the smallest. Columns of ``docs`` with one of the new
    names are replaced. An empty table gives no rows.
    """
    buckets = max(2 * shuffle_partitions(docs.sparkSession), 16)
    block, whole, own = unused(docs, "_block"), unused(docs, "_whole"), unused(docs, "_key")
    new = ("n_words", "n_removed", "removed", "kept_text")
    kept = [c for c in docs.columns if c.lower() not in new]
    dealt = docs.select(*[column(c) for c in kept], F.coalesce(column(text), F.lit("")).alias(whole), column(key).cast("long").alias(own),
                        F.pmod(F.xxhash64(column(key)), F.lit(buckets)).cast("int").alias(block))

    def entries(table: pa.Table) -> pa.Table:
        index = _index(*_columns(table, whole, own), window)
        ends = _bucket_ends(index.hashes, buckets)
        rows = [(b, low, high) for b, (low, high) in enumerate(zip(np.append(0, ends[:-1]), ends, strict=True)) if high > low]
        number = table.column(block)[0].as_py()
        return pa.table([
            pa.array([b for b, _, _ in rows], pa.int32()), pa.array([number] * len(rows), pa.int32()),
            pa.array([_planes(np.diff(index.hashes[low:high], prepend=np.uint64(0))) for _, low, high in rows], pa.binary()),
            pa.array([_planes(index.first[low:high]) for _, low, high in rows], pa.binary())], ["bucket", "block", "hashes", "keys"])

    def answers(table: pa.Table) -> pa.Table:
        hashes = [np.cumsum(_values(h.as_py()), dtype=np.uint64) for h in table.column("hashes")]
        first = np.concatenate([_values(k.as_py()).view(np.int64) for k in table.column("keys")])
        ends, all_hashes = np.cumsum([len(h) for h in hashes]), np.concatenate(hashes)
        order = np.argsort(all_hashes)
        ordered = all_hashes[order]
        new = np.append(True, ordered[1:] != ordered[:-1])
        smallest = np.minimum.reduceat(first[order], np.flatnonzero(new))
        earlier = np.empty(len(first), bool)
        earlier[order] = first[order] > smallest[np.cumsum(new) - 1]
        bits = [np.packbits(x).tobytes() for x in np.split(earlier, ends[:-1])]
        return pa.table([table.column("block"), table.column("bucket"), pa.array(bits, pa.binary())], ["block", "bucket", "earlier"])

    def parse(table: pa.Table, found: pa.Table) -> pa.Table:
        texts, keys = _columns(table, whole, own) if table.num_rows else (pa.array([], pa.large_string()), np.zeros(0, np.int64))
        index = _index(texts, keys, window)
        ends = _bucket_ends(index.hashes, buckets)
        earlier = np.zeros(len(index.hashes), bool)
        for bucket, bits in zip(found.column("bucket").to_pylist(), found.column("earlier").to_pylist(), strict=True):
            low = ends[bucket - 1] if bucket else 0
            earlier[low : ends[bucket]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=ends[bucket] - low)
        words, counts = index.words, index.words.counts
        repeated = earlier[index.inverse] | (keys[words.text[index.at]] > index.first[index.inverse])
        steps = np.zeros(len(words.hash) + 1, np.int64)
        steps[index.at[repeated]] += 1
        steps[index.at[repeated] + window] -= 1
        gone = np.cumsum(steps[:-1]) > 0
        removed = np.bincount(words.text[gone], minlength=len(counts))
        return _result(table.select(kept), words, gone, removed)

    added = StructType.fromDDL("n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept_text string")
    schema = StructType(dealt.select(*[column(c) for c in kept]).schema.fields + added.fields)
    indexed = dealt.groupBy(block).applyInArrow(entries, _ENTRIES)
    answered = indexed.groupBy("bucket").applyInArrow(answers, _ANSWERS)
    return dealt.groupBy(block).cogroup(answered.groupBy("block")).applyInArrow(parse, schema)


def _result(table: pa.Table, words: Words, gone: np.ndarray, removed: np.ndarray) -> pa.Table:
    """The table with counts, removed runs and kept text of each document."""
    text, own = words.text, np.arange(len(gone)) - np.repeat(words.bounds[:-1], words.counts)
    edge = np.append(True, text[1:] != text[:-1])[: len(gone)]
    starts = np.flatnonzero(gone & (edge | ~np.append(False, gone[:-1])[: len(gone)]))
    last = np.append(edge[1:], True)[: len(gone)]
    ends = np.flatnonzero(gone & (last | ~np.append(gone[1:], False)[: len(gone)]))
    offsets = np.searchsorted(text[starts], np.arange(table.num_rows + 1))
    runs = pa.StructArray.from_arrays([pa.array(own[starts], pa.int64()), pa.array(own[ends] + 1, pa.int64())], ["start", "end"])

    stay = np.flatnonzero(~gone)
    size = words.end[stay] - words.start[stay] + 1
    total = np.cumsum(size)
    taken = np.repeat(words.start[stay] - total + size, size) + np.arange(total[-1] if len(total) else 0)
    out = np.append(words.data, np.uint8(32))[taken]
    out[total - 1] = 32
    bounds = np.append(0, total)[np.searchsorted(text[stay], np.arange(table.num_rows + 1))]
    raw = out.tobytes()
    texts = [raw[a : max(a, b - 1)].decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    for name, values in (("n_words", pa.array(words.counts, pa.int64())), ("n_removed", pa.array(removed, pa.int64())),
                         ("removed", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)), ("kept_text", pa.array(texts, pa.string()))):
        table = table.append_column(name, values)
    return table
