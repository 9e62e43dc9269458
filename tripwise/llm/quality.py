"""Score documents for quality with a factorisation machine.

Inputs are hashed words and statistics of the text's structure. Each input has a weight and a
short vector; two inputs that occur together add the product of their vectors. The sum over
all pairs equals half of (square of the sum minus sum of the squares), so a score takes time
in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.tables import column, unused
from tripwise.llm.words import pieces, read_words, text_bytes

BINS = 1024
# Labelled documents that training uses at most, those with the smallest hash of their id.
TRAINING_ROWS = 12_000
_CLASSES = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (32, 9), "line": (10, 13),
            "stop": map(ord, ".,;:"), "quote": map(ord, "'\"()-"), "symbol": map(ord, "#$%&*+/<=>@[\\]^_`{|}~"), "mark": map(ord, "!?"), "wide": range(128, 256)}
_CLASS_OF = np.zeros(256, np.int64) + len(_CLASSES)
for _k, _v in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_v)] = _k


class Machine(NamedTuple):
    """A trained factorisation machine over standardised inputs."""

    mean: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, inputs: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of inputs."""
        x = np.clip((inputs - self.mean) / self.scale, -6, 6)
        pairs = ((x @ self.factors) ** 2 - x**2 @ self.factors**2).sum(1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))


def inputs_of(texts: pa.Array) -> np.ndarray:
    """One row of inputs for each text; null and empty texts have zeros only."""
    n = len(texts)
    words = read_words(texts)
    data, offsets = text_bytes(texts)
    size, count = np.maximum(np.diff(offsets), 1), np.maximum(words.counts, 1)
    bins = np.bincount(words.text * BINS + (words.hash % BINS).astype(np.int64), minlength=n * BINS).reshape(n, BINS)
    of_byte = np.repeat(np.arange(n), np.diff(offsets))
    kinds = np.bincount(of_byte * 16 + _CLASS_OF[data], minlength=n * 16).reshape(n, 16)[:, : len(_CLASSES) + 1] / size[:, None]
    distinct = np.unique(words.hash ^ (words.text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    length = words.end - words.start
    first, last = words.data[words.start], words.data[words.end - 1]
    means = [np.bincount(words.text, x, n) / count for x in (
        length, length**2, length > 15, length <= 2, (first >= 65) & (first <= 90), (last < 48) | (last > 57) & (last < 65),
        (last == 33) | (last == 38) | (last == 37) | (last == 36) | (last == 35) | (last == 42))]
    shares = np.stack([np.log1p(words.counts), np.log1p(np.diff(offsets)), np.bincount(words.text[distinct], minlength=n) / count, (bins**2).sum(1) / count**2, *means], 1)
    return np.concatenate([bins / np.sqrt(count)[:, None], kinds * (np.diff(offsets) > 0)[:, None], shares], 1).astype(np.float32)


def train(inputs: np.ndarray, labels: np.ndarray, rank: int = 6, epochs: int = 40, seed: int = 0) -> Machine:
    """Fit a machine by mini-batch gradient steps (Adam). Without both labels it scores their share."""
    rng = np.random.default_rng(seed)
    mean, scale = inputs.mean(0), np.maximum(inputs.std(0), 1e-3)
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    x = np.clip((inputs - mean) / scale, -6, 6)
    params = [np.array([np.log(share / (1 - share))]), np.zeros(x.shape[1]), rng.normal(0, 0.01, (x.shape[1], rank))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs if len(set(labels.tolist())) > 1 else 0):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 256):
            b, y = x[order[at : at + 256]], labels[order[at : at + 256]]
            summed = b @ params[2]
            z = params[0] + b @ params[1] + (summed**2 - b**2 @ params[2] ** 2).sum(1) / 2
            e = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(b)
            grads = [np.array([e.sum()]), b.T @ e + 2e-3 * params[1], b.T @ (e[:, None] * summed) - (b**2).T @ e[:, None] * params[2] + 2e-3 * params[2]]
            step += 1
            for p, g, (m, v) in zip(params, grads, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g**2 - v)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Machine(mean, scale, float(params[0][0]), params[1].astype(np.float32), params[2].astype(np.float32))


def _few(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, text):
        yield from (piece.slice(k, 1000) for k in range(0, piece.num_rows, 1000))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", rows: int = TRAINING_ROWS) -> Machine:
    """Train on labelled documents, at most ``rows`` of them; labels that are null don't count."""
    chosen = labels.select(column(key).alias("key"), column(label).cast("double").alias("label")).dropna()
    chosen = chosen.orderBy(F.xxhash64("key"), "label").limit(rows)  # the bound that allows the broadcast
    texts = docs.select(column(key).alias("key"), column(text).alias("text")).join(F.broadcast(chosen), "key").select("text", "label")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _few(batches, "text"):
            rows = [r.tobytes() for r in inputs_of(piece.column("text")).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), piece.column("label")], ["inputs", "label"])

    got = sorted((r.inputs, r.label) for r in texts.mapInArrow(measure, "inputs binary, label double").toLocalIterator())
    width = inputs_of(pa.array([""])).shape[1]
    inputs = np.frombuffer(b"".join(bytes(i) for i, _ in got), np.float16).reshape(-1, width).astype(np.float32)
    if not len(inputs):
        inputs = np.zeros((1, width), np.float32)
    return train(inputs, np.array([y for _, y in got]))


def score_quality(docs: DataFrame, machine: Machine, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to every document, null and empty ones included.

    Rows that repeat get the same score. A column of ``docs`` named ``score`` is replaced.
    """
    whole = unused(docs, "_whole")
    kept = docs.select(*[column(c) for c in docs.columns if c.lower() != "score"], F.coalesce(column(text), F.lit("")).alias(whole), F.lit(0.0).alias("score"))
    sent = docs.sparkSession.sparkContext.broadcast(tuple(machine))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Machine(*sent.value)
        for piece in _few(batches, whole):
            scores = own.score(inputs_of(piece.column(whole))).astype(float)
            yield piece.set_column(piece.num_columns - 1, piece.schema.field(piece.num_columns - 1), pa.array(scores))

    return kept.mapInArrow(score, kept.schema).drop(whole)


def held_out(key: Column, folds: int = 5) -> Column:
    """Whether a row belongs to the fold that training never sees."""
    return F.crc32(key.cast("string")) % folds == 0
