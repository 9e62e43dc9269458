"""Find nearest neighbours by cosine with randomly rotated one-bit codes.

A vector is taken relative to a centre, rotated at random, and kept as the sign of each
component with a few scalars. From these an inner product is estimated together with an error
bound. In each block of vectors only those are compared exactly whose estimate could, within
its bound, reach the best ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.tables import column

# Vectors from which the centre is computed.
SAMPLE = 5_000
# A block holds about this many vectors, or queries.
BLOCK = 16_384
QUERIES = 4_096
# Width of the error bound in standard deviations.
CERTAINTY = 3.0


def _usable(vector: Column) -> Column:
    """Not null, not zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@lru_cache(maxsize=4)
def _turn(size: int, seed: int = 0) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


class Rotation:
    """The centre and random rotation that queries and vectors of one length share."""

    def __init__(self, centre: np.ndarray):
        self.centre, self.turn = centre, _turn(len(centre))

    def relative(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rotated unit vectors from the centre, their distance to it and inner product with it."""
        away = unit - self.centre
        distance = np.linalg.norm(away, axis=1)
        return (away / np.maximum(distance, 1e-12)[:, None]) @ self.turn, distance, unit @ self.centre

    def encode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Packed signs, their inner product with the rotated vector, distance and centre product."""
        turned, distance, product = self.relative(unit)
        return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(turned.shape[1]), distance, product

    def estimate(self, codes: tuple, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated cosines of all (query, vector) pairs, and the error bound of each."""
        bits, match, distance, product = codes
        turned, away, central = self.relative(queries)
        size = turned.shape[1]
        signs = (np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
        match = np.maximum(match, 1e-6)
        scale = away[:, None] * distance
        inner = (turned.astype(np.float32) @ signs.T) / match
        bound = CERTAINTY * np.sqrt(np.maximum(1 - match**2, 0)) / match / np.sqrt(max(size - 1, 1))
        return scale * inner + central[:, None] + product - self.centre @ self.centre, scale * bound + 1e-6


def _scaled(rows: np.ndarray) -> np.ndarray:
    """Each row times a power of two that brings its largest component near 1, so that no square overflows or vanishes."""
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(1))[1][:, None])


def _matrix(values: pa.ChunkedArray) -> np.ndarray:
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in values.chunks])
    return _scaled(flat.astype(np.float64).reshape(len(values), -1))


def _centres(sample: list[list[float]]) -> dict[int, np.ndarray]:
    """The mean unit vector of each length in the sample."""
    of_length: dict[int, list] = {}
    for v in sample:
        of_length.setdefault(len(v), []).append(v)
    scaled = {n: _scaled(np.array(vectors)) for n, vectors in of_length.items()}
    return {n: (v / np.linalg.norm(v, axis=1)[:, None]).mean(0) for n, v in scaled.items()}


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows nearest by cosine to each row that ``is_query`` marks: query_id, rank, vec_id, score.

    All usable rows of the query's length but those with its own id are candidates; ties go to
    the smaller id. Null, zero and non-finite vectors take no part. With fewer candidates than
    ``k`` all are returned, and none for an empty table.
    """
    own = vectors.select(column(key).cast("long").alias("id"), column(vector).cast("array<double>").alias("v"), is_query.alias("asks")).filter(_usable(F.col("v")))
    total = own.select(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries")).first()
    centres = _centres([r.v for r in own.select("v").orderBy(F.xxhash64("id")).limit(SAMPLE).collect()])
    blocks, askers = -(-total.rows // BLOCK) or 1, -(-total.queries // QUERIES) or 1

    def place(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    own = own.withColumn("n", F.size("v"))
    asked = own.filter("asks").select("n", "id", "v", place(askers, 1).alias("a")).withColumn("b", every(blocks))
    stored = own.select("n", "id", "v", place(blocks, 2).alias("b")).withColumn("a", every(askers))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        ids, asks = rows.column("id").to_numpy(), queries.column("id").to_numpy()
        out: list[tuple] = []
        if len(ids) and len(asks):
            v, q = _matrix(rows.column("v")), _matrix(queries.column("v"))
            rotation = Rotation(centres.get(v.shape[1], np.zeros(v.shape[1])))
            norms, own_norms = np.sqrt((v * v).sum(1)), np.sqrt((q * q).sum(1))
            codes = rotation.encode(v / norms[:, None])
            for at in range(0, len(asks), 256):
                guess, bound = rotation.estimate(codes, q[at : at + 256] / own_norms[at : at + 256, None])
                for j, (g, e) in enumerate(zip(guess, bound, strict=True), at):
                    low = np.where(ids == asks[j], -np.inf, g - e)
                    least = np.partition(low, -k)[-k] if len(low) > k else -np.inf
                    near = np.flatnonzero((g + e >= least) & (ids != asks[j]))
                    score = (v[near] * q[j]).sum(1) / (norms[near] * own_norms[j])
                    best = np.lexsort((ids[near], -score))[:k]
                    out += zip([asks[j]] * len(best), ids[near][best], score[best], strict=True)
        columns = zip(*out, strict=True) if out else ([], [], [])
        return pa.table([pa.array(np.array(c, t)) for c, t in zip(columns, ("i8", "i8", "f8"), strict=True)], ["query_id", "vec_id", "score"])

    found = asked.groupBy("n", "a", "b").cogroup(stored.groupBy("n", "a", "b")).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
