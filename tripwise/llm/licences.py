"""Find licence texts in documents with a positional index of rare words.

Each template lists its words by position. Its rarest words over all documents (highest
inverse document frequency) are looked up in a text; those that agree on where the template
would begin make a candidate, which holds if the template's key phrase stands there whole
and enough of its other words are in place. Where a longer notice explains the key phrase of
a shorter one, only the longer one holds.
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


class Template(NamedTuple):
    """A licence wording; ``key`` is the part of ``words`` that must stand without a change."""

    label: str
    words: str
    key: str


# A phrase that names a licence is a template that is its own key.
PHRASES = [Template("mit", "mit license", "mit license"), Template("apache", "apache license", "apache license"),
           Template("gpl", "general public license", "general public license")]
NOTICES = [
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Template("apache-notice", "licensed under the apache license version 2 0", "licensed under the apache license"),
    Template("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    Template("bsd-text", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Template("cc-by", "licensed under cc by", "cc by"),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Template("mpl-notice", "subject to the terms of the mozilla public license", "mozilla public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
]
RARE_WORDS = 3
# Of a notice's words, the share that must be in place.
LEAST_SHARE = 0.6


def _ids(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = read_words(texts, ALPHANUMERIC, lower=True)
    at = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words.hash, at, -1), words.text, words.bounds


def _hashes(text: str) -> np.ndarray:
    return read_words(pa.array([text]), ALPHANUMERIC, lower=True).hash


def word_frequencies(docs: DataFrame, templates: list[Template], text: str = "text") -> dict[int, int]:
    """In how many documents each template word occurs, by the word's hash."""
    vocabulary = np.unique(np.concatenate([_hashes(t.words) for t in templates]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for piece in pieces(batches):
            ids, of, _ = _ids(piece.column("text"), vocabulary)
            known = np.flatnonzero(ids >= 0)
            total += np.bincount(np.unique(of[known] * len(vocabulary) + ids[known]) % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total)], ["word", "n"])

    found = docs.select(F.coalesce(column(text), F.lit("")).alias("text")).mapInArrow(count, "word long, n long")
    seen = {r.word: r.n for r in found.groupBy("word").agg(F.sum("n").alias("n")).collect()}  # one row for each template word
    return {int(h): seen.get(i, 0) for i, h in enumerate(vocabulary)}


def scan_licences(docs: DataFrame, templates: list[Template] | None = None, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``matches`` (label, start word, share of the template's words in place)
    and ``score`` (the largest share, 0 without a match) to every document.

    A template that is its own key is a phrase and counts wherever it stands. Words are
    lower-case runs of letters and digits. Null and empty texts have none. Rows that
    repeat are treated alike. Columns of ``docs`` with one of the new names are replaced.
    """
    templates = PHRASES + NOTICES if templates is None else templates
    seen = word_frequencies(docs, templates, text)
    vocabulary = np.array(sorted(seen), np.uint64)
    rarity = np.array([seen[int(h)] for h in vocabulary])
    index = []
    for t in templates:
        ids, key = np.searchsorted(vocabulary, _hashes(t.words)), np.searchsorted(vocabulary, _hashes(t.key))
        at = next(i for i in range(len(ids)) if (ids[i : i + len(key)] == key).all())
        rare = at + np.lexsort((np.arange(len(key)), rarity[key]))[:RARE_WORDS]
        index.append((t.label, ids, at, len(key), rare))
    index.sort(key=lambda t: -len(t[1]))
    anchors = np.zeros(len(vocabulary) + 1, bool)
    anchors[np.concatenate([ids[rare] for _, ids, _, _, rare in index])] = True

    whole, state = unused(docs, "_whole"), unused(docs, "_state")
    kept = docs.select(*[column(c) for c in docs.columns if c.lower() not in ("n_words", "matches", "score")], F.coalesce(column(text), F.lit("")).alias(whole),
                       F.lit(None).cast("struct<n_words:long,matches:array<struct<label:string,start:long,share:double>>>").alias(state))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, whole):
            ids, of, bounds = _ids(piece.column(whole), vocabulary)
            matches: list[list[dict]] = [[] for _ in range(piece.num_rows)]
            places = np.flatnonzero(anchors[ids])
            explained = np.zeros(len(ids), np.int64)  # by the longest notice that has the word in place: its length
            for label, words, key, size, rare in index:
                begin, votes = np.unique(np.concatenate([places[ids[places] == words[r]] - r for r in rare]), return_counts=True)
                begin = begin[votes == len(rare)]
                first = begin + key
                begin = begin[(first >= 0) & (first + size <= len(ids))]
                first = begin + key
                same = of[first] == of[first + size - 1]
                for k in range(size):
                    same &= ids[first + k] == words[key + k]
                for b in begin[same]:
                    t = of[b + key]
                    low, high = max(b, bounds[t]), min(b + len(words), bounds[t + 1])
                    placed = ids[low:high] == words[low - b : high - b]
                    share = float(placed.sum() / len(words))
                    if size < len(words):
                        if share < LEAST_SHARE or (explained[b + key : b + key + size] > len(words)).all():
                            continue
                        explained[low:high] = np.maximum(explained[low:high], placed * len(words))
                    matches[t].append({"label": label, "start": int(low - bounds[t]), "share": share})
            rows = [{"n_words": int(n), "matches": m} for n, m in zip(np.diff(bounds), matches, strict=True)]
            yield piece.set_column(piece.num_columns - 1, piece.schema.field(piece.num_columns - 1), pa.array(rows, piece.schema.field(piece.num_columns - 1).type))

    found = kept.mapInArrow(scan, kept.schema)
    best = F.coalesce(F.array_max(F.transform(column(state)["matches"], lambda m: m["share"])), F.lit(0.0))
    return found.select(*[column(c) for c in found.columns if c not in (whole, state)], column(state)["n_words"].alias("n_words"),
                        column(state)["matches"].alias("matches"), best.alias("score"))
