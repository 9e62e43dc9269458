"""Tokenise documents into directly addressable codes, and read them back.

Token ids are cut into bytes, the lowest in level 0. An id continues in the next level while
higher bytes remain, which a bitmap per level marks. A rank directory (continuing ids before
each word of 64) says where in the next level an id continues, so any token is found with a
few look-ups and no block is decoded.

Ids are stored as rows of one Parquet table in ascending order of the documents. Such a row
(a segment) holds whole documents, and at most about ``SEGMENT`` ids if it holds several. It
knows how many ids come before it in its file, so readers only add up the totals of the files.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.llm.tables import column
from tripwise.llm.words import hash_ranges, pieces, process_cache, text_bytes

SEGMENT = 1 << 18
_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])
_SEGMENTS = "part int, start long, first_key long, keys binary, ends binary, n_tokens long, codes binary"


def encode_ids(ids: np.ndarray) -> bytes:
    """The codes of an array of ids: per level its length, bytes, bitmap and rank directory."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        bits = np.concatenate([bits, np.zeros(-len(bits) % 8, np.uint8)]).view("<u8")
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(bits))])[: len(bits)].astype("<u4")
        levels.append(struct.pack("<Q", len(rest)) + (rest & 0xFF).astype(np.uint8).tobytes() + bits.tobytes() + ranks.tobytes())
        rest = rest[more] >> 8
        if not len(rest):
            return bytes([len(levels)]) + b"".join(levels)


class Codes:
    """Ids behind ``encode_ids``: ``codes[i]`` reads one, ``codes.all()`` reads all."""

    def __init__(self, codes: bytes):
        self.levels, at = [], 1
        for _ in range(codes[0]):
            (n,) = struct.unpack_from("<Q", codes, at)
            words = -(-n // 64)
            low = np.frombuffer(codes, np.uint8, n, at + 8)
            bits = np.frombuffer(codes, "<u8", words, at + 8 + n)
            self.levels.append((low, bits, np.frombuffer(codes, "<u4", words, at + 8 + n + 8 * words)))
            at += 8 + n + 12 * words

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for k, (low, bits, ranks) in enumerate(self.levels):
            value |= int(low[i]) << 8 * k
            word, bit = int(bits[i >> 6]), i & 63
            if not word >> bit & 1:
                break
            i = int(ranks[i >> 6]) + (word & ((1 << bit) - 1)).bit_count()
        return value

    def all(self) -> np.ndarray:
        out, at = np.zeros(len(self), np.uint32), np.arange(len(self))
        for k, (low, bits, _) in enumerate(self.levels):
            out[at] |= low.astype(np.uint32) << np.uint32(8 * k)
            at = at[np.unpackbits(bits.view(np.uint8), count=len(low), bitorder="little").astype(bool)]
        return out


def _piece_starts(data: np.ndarray, offsets: np.ndarray, added: list[bytes]) -> np.ndarray:
    """Where texts can be cut without changing their ids.

    The tokeniser's own word pattern always ends a word where white space follows anything
    else, and where anything but a letter follows an ASCII letter. Its ``added`` tokens are
    found before words are, so no cut lies in one. Nor does one lie at its edges, since
    such a token may depend on the character beside it or take in white space.
    """
    begins = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        before, after = data[:-1], data[1:]
        solid = (before > 32) & (before < 127)  # bytes from 128 on may end a wide space
        latin = np.zeros(len(before), bool)
        latin[1:] = (before[1:] >= 128) & (before[:-1] >= 0xC3) & (before[:-1] < 0xE0)
        begins[1:-1] |= (_SPACE[after] & (solid | latin)) | (_LETTER[before] & (after < 128) & ~_LETTER[after])
    raw = data.tobytes() if added else b""
    for token in added:
        at = raw.find(token)
        while at >= 0:
            begins[at : at + len(token) + 1] = False
            at = raw.find(token, at + 1)
    begins[offsets] = True
    begins[len(data)] = False
    return np.flatnonzero(begins)


class _Encoder:
    """Encodes each distinct piece once per process; its ids stay in flat arrays."""

    # Pieces remembered at once; beyond it the memory starts anew, which only costs time.
    MOST = 2_000_000

    def __init__(self, tokenizer: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values() if t.content]
        self.forget()

    def forget(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.uint16), np.zeros(1, np.int64)

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in turn, and how many each has."""
        ends = np.append(starts[1:], len(data))
        hashes, first, inverse = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        new = np.flatnonzero(self.hashes[at] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if len(new):
            if len(self.hashes) > self.MOST:
                self.forget()
                return self.encode(data, starts)
            raw = data.tobytes()
            found = []
            for at in range(0, len(new), 1024):  # the tokeniser's results take far more memory than their ids
                some = [raw[starts[i] : ends[i]].decode() for i in first[new[at : at + 1024]]]
                found += [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
            self.ids = np.concatenate([self.ids.astype(kind), np.concatenate(found).astype(kind)])
            places = np.arange(len(self.ends) - 1, len(self.ends) - 1 + len(new))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found])])
            where = np.searchsorted(self.hashes, hashes[new])
            self.hashes, self.places = np.insert(self.hashes, where, hashes[new]), np.insert(self.places, where, places)
            at = np.searchsorted(self.hashes, hashes)
        place = self.places[at][inverse]
        begin, count = self.ends[place], self.ends[place + 1] - self.ends[place]
        total = np.cumsum(count)
        return self.ids[np.repeat(begin - total + count, count) + np.arange(total[-1] if len(total) else 0)], count


def encode_texts(encoder: _Encoder, texts: pa.Array, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in turn, each closed by ``end_id``, and where each text's ids end."""
    data, offsets = text_bytes(texts)
    starts = _piece_starts(data, offsets, encoder.added)
    ids, count = encoder.encode(data, starts) if len(starts) else (np.zeros(0, np.uint16), np.zeros(0, np.int64))
    ends = np.concatenate([[0], np.cumsum(count)])[np.searchsorted(starts, offsets[1:])]
    if end_id is None:
        return ids, ends
    return np.insert(ids.astype(np.uint32), ends, end_id), ends + np.arange(1, len(ends) + 1)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = 2, text: str = "text", key: str = "doc_id") -> None:
    """Write the ids of every document, in ascending order of ``key``, to a new table at ``path``.

    Null texts count as empty and hold only the end id. Rows that repeat are all written, in
    any order among themselves; null keys come first. An empty table gives an empty one.
    """
    with open(tokenizer_file, "rb") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        cache, part, start = process_cache("tokens"), TaskContext.get().partitionId(), 0
        name = f"encoder{zlib.crc32(tokenizer.value)}"
        encoder = cache.get(name) or cache.setdefault(name, _Encoder(tokenizer.value))
        held: list[tuple] = []

        def segment() -> pa.RecordBatch:
            keys, sizes, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            row = [part, start, int(keys[0]), keys.astype("<i8").tobytes(), np.cumsum(sizes).astype("<i8").tobytes(), len(ids), encode_ids(ids)]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)],
                                              ["part", "start", "first_key", "keys", "ends", "n_tokens", "codes"])

        for piece in pieces(batches, limit=1 << 19):
            ids, ends = encode_texts(encoder, piece.column("text"), end_id)
            keys = piece.column("key").fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            held.append((keys, np.diff(ends, prepend=0), ids))
            if (size := sum(len(x[2]) for x in held)) >= SEGMENT:
                yield segment()
                start += size
        if held:
            yield segment()

    ordered = docs.select(column(key).cast("long").alias("key"), F.coalesce(column(text), F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange(F.col("key")).sortWithinPartitions("key")
    ordered.mapInArrow(segments, _SEGMENTS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Read a table of ``write_tokens``: per document its key, ``start`` (ids of all documents
    before it), ``n_tokens``, ``ids_crc32`` (of the ids as little-endian 32-bit integers) and,
    if asked for, the ``ids``."""
    stored = spark.read.schema(_SEGMENTS).parquet(path)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each file
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before_part"))
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, ends, codes, begin = (batch.column(c)[row].as_py() for c in ("keys", "ends", "codes", "begin"))
                ids, ends = Codes(codes).all().astype("<u4"), np.frombuffer(ends, "<i8")
                starts = np.concatenate([[0], ends[:-1]])
                raw = memoryview(ids.tobytes())
                columns = [pa.array(np.frombuffer(keys, "<i8")), pa.array(starts + begin), pa.array(ends - starts),
                           pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts, ends, strict=True)], pa.int64())]
                names = ["key", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.astype(np.int32)))
                    names.append("ids")
                out = pa.RecordBatch.from_arrays(columns, names)
                yield from (out.slice(k, 2000) for k in range(0, out.num_rows, 2000))

    schema = "key long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    placed = stored.join(F.broadcast(parts), "part")  # two numbers for each file
    read = placed.select("keys", "ends", "codes", (F.col("start") + F.col("before_part")).alias("begin")).mapInArrow(documents, schema)
    real = F.when(F.col("key") != np.iinfo(np.int64).min, F.col("key"))
    return read.withColumn("key", real).withColumnRenamed("key", key)
