"""Positions of regular-expression matches with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Running totals add up blocks of this many items first, so long arrays stay cheap.
BLOCK = 64


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _total(items: Column) -> Column:
    return F.aggregate(items, F.lit(0), lambda a, x: a + x)


def with_offsets(lengths: Column, use: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """``use(offset)``, where ``offset(i)`` is the sum of the first ``i`` of ``lengths``."""

    def blocks(items: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int")),
                           lambda b: _total(F.slice(items, b * BLOCK + 1, F.lit(BLOCK))))

    def offsets(items: Column, before: Column) -> Column:
        return use(lambda i: F.get(before, F.floor(i / BLOCK).cast("int"))
                   + _total(F.slice(items, F.floor(i / BLOCK).cast("int") * BLOCK + 1, i % BLOCK)))

    return bind(lengths, lambda items: bind(
        bind(blocks(items), lambda sums: F.transform(sums, lambda _, b: _total(F.slice(sums, F.lit(1), b)))),
        lambda before: offsets(items, before)))


def split_matches(text: Column, pattern: str) -> Column:
    """Array of (gap, match): the text before each match and the match; the last match is null."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))


def match_spans(text: Column, pattern: str) -> Column:
    """Array of (start, end, value) for every leftmost match, in code points, ends exclusive."""

    def spans(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["match"]), F.lit(0)))
        return with_offsets(lengths, lambda offset: F.transform(
            F.slice(parts, F.lit(1), F.size(parts) - 1),
            lambda p, i: bind(offset(i) + F.length(p["gap"]), lambda at: F.struct(
                at.alias("start"), (at + F.length(p["match"])).alias("end"), p["match"].alias("value")))))

    return bind(split_matches(text, pattern), spans)
