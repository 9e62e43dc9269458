"""Put documents into shards of nearly equal bytes, equal texts together.

Texts are ordered by their hash and never parted. Each shard is a contiguous run of that
order, and the largest shard is as small as any such cut allows.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.tables import column, unused

# Equal texts fall into one of this many ordered units, the atoms of the cut. Fixed, so the
# list of their sizes that reaches the driver has a fixed bound.
UNITS = 1 << 16
# Rows of a shard are numbered in this many parts at once.
CELLS = 1 << 10


def smallest_capacity(sizes: list[int], shards: int) -> tuple[int, list[int]]:
    """The least capacity into which ``shards`` contiguous runs of ``sizes`` fit, and the ends of the runs."""
    ends = [0, *accumulate(sizes)]

    def cut(capacity: int) -> list[int]:
        cuts, at = [], 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
            cuts.append(at)
        return cuts

    low, high = max([0, *sizes, -(-ends[-1] // shards)]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if cut(middle)[-1] >= len(sizes) else (middle + 1, high)
    return low, cut(low)


def shard_documents(docs: DataFrame, shards: int = 8, text: str = "text", order: str = "doc_id") -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus one), ``shard`` and ``slot`` (gapless from 0 in each shard).

    Null texts have size 1 and go with empty ones. Rows that repeat each get a slot. A column
    of ``docs`` that has one of the new names is replaced. With fewer distinct texts than
    shards, some shards stay empty; an empty table gives no rows.
    """
    new = {n: unused(docs, f"_{n}") for n in ("unit", "size", "shard", "cell", "slot", "before")}
    whole = F.coalesce(column(text), F.lit(""))
    sized = docs.withColumns({
        new["unit"]: F.shiftrightunsigned(F.xxhash64(whole), 48).cast("int"),
        new["size"]: F.octet_length(whole).cast("long") + 1,
    })
    found = dict(sized.groupBy(new["unit"]).agg(F.sum(new["size"])).collect())  # at most UNITS rows
    cuts = smallest_capacity([found.get(u, 0) for u in range(UNITS)], shards)[1]
    shard = F.lit(shards - 1)
    for k in reversed(range(shards - 1)):
        shard = F.when(column(new["unit"]) < cuts[k], k).otherwise(shard)
    placed = sized.withColumns({new["shard"]: shard, new["cell"]: F.pmod(F.xxhash64(column(order)), F.lit(CELLS)).cast("int")})
    keys = [new["shard"], new["cell"]]
    counted = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(new["shard"]).orderBy(new["cell"]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.select(*keys, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(new["before"]))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(column(order), new["unit"]))
    numbered = placed.withColumn(new["slot"], place).join(F.broadcast(offsets), keys)  # shards * CELLS rows
    kept = [column(c) for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    return numbered.select(*kept, column(new["size"]).alias("size"), column(new["shard"]).alias("shard"),
                           (column(new["slot"]) - 1 + column(new["before"])).cast("long").alias("slot"))
