"""Operators that count lines, terms and phrases over a corpus, against brute-force versions on made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tripwise.llm import divergence, lines, phrases, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_lines string, `_own` string, _gone string"


@pytest.fixture(scope="module")
def spark_empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _frame(spark, rows):
    """Rows of (doc_id, text, lang, source) with columns whose names clash with those of the operators."""
    return spark.createDataFrame([(*r, "x", None, "y") for r in rows], SCHEMA)


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def _kept_lines(rows, shortest, documents):
    holders = defaultdict(set)
    least = -(2**63)
    norm = lambda line: _lower(line.strip(" \t\n\x0b\x0c\r"))
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[norm(line)].add(least if doc is None else doc)
    out = []
    for doc, text, *_ in rows:
        all_lines = (text or "").split("\n")
        own = least if doc is None else doc
        stay = [x for x in all_lines if not (len(norm(x)) >= shortest and len(holders[norm(x)]) >= documents and own != max(holders[norm(x)]))]
        out.append((doc, len(all_lines), len(all_lines) - len(stay), "\n".join(stay)))
    return out


def _line_rows():
    rng = random.Random(3)
    common = [f"This line stands in many documents, number {i}, É and 漢字 included" for i in range(6)]
    rows = []
    for doc in range(60):
        some = [rng.choice([rng.choice(common), f"  {rng.choice(common).upper()}\t", f"own line {doc} " + "x" * 40, "short", "", "\r"]) for _ in range(rng.randint(1, 12))]
        rows.append((doc, "\n".join(some), "en", "a"))
    rows += [(100, None, None, None), (101, "", "en", "a"), (102, "\n\n", "en", "a"), (None, common[0], "en", "a"), (None, common[1] + "\n", "en", "a")]
    rows += [(103, "\n".join(common * 300), "en", "a"), rows[0], (5, "another text under one id\n" + common[2], "en", "a")]
    return rows


def test_lines_of_many_documents_stay_in_the_last_one(spark, spark_empty):
    rows = _line_rows()
    docs = _frame(spark, rows)
    out = lines.drop_repeated_lines(docs, shortest=40, documents=5)
    assert out.columns == ["doc_id", "text", "lang", "source", "_own", "_gone", "n_lines", "n_dropped", "kept_text"]
    found = [(r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in out.collect()]
    assert Counter(found) == Counter(_kept_lines(rows, 40, 5))
    assert sum(r[2] for r in found) > 100
    assert lines.drop_repeated_lines(spark_empty).count() == 0


def _audit(rows, documents, best):
    """The audit as plain counting, with Python's unbounded integers."""
    held, counts, groups = defaultdict(set), defaultdict(Counter), set()
    for at, (_, text, lang, source) in enumerate(rows):
        group = (lang or "", source or "")
        groups.add(group)
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""):
            held[group[0], _lower(term)].add(at)
            counts[group][_lower(term)] += 1
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for (of, t), docs in held.items() if of == lang and len(docs) >= documents]
        sources = [s for of, s in groups if of == lang]
        everywhere = Counter()
        for s in sources:
            everywhere.update(counts[lang, s])

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(everywhere)
        price = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(o, sum(price(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, price(p[s][t], q[t])) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, best)):
                ordered = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ordered, 1)]
    return out


def _term_rows():
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "abcdefghij" for b in ("or", "É", "漢", "x")]
    rows = [(i, " ".join(rng.choices(vocabulary, weights=range(1, 41), k=rng.randint(0, 60))), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", "d", None]))
            for i in range(300)]
    rows += [(300, None, "xx", "a"), (301, "12 34", "xx", "b"), (302, "", "xx", None), (303, "only one source", "yy", "a"), (304, "aor " * 5000, "en", "z"), (305, "", "en", "")]
    return [*rows, rows[0], rows[0]]


def test_audit_of_sources_equals_plain_counting(spark, spark_empty, monkeypatch):
    rows = _term_rows()
    expected = Counter(_audit(rows, 10, 10))
    assert Counter(map(tuple, divergence.audit_sources(_frame(spark, rows)).collect())) == expected
    monkeypatch.setattr(divergence, "CELLS", 32)  # many small blocks
    assert Counter(map(tuple, divergence.audit_sources(_frame(spark, rows)).collect())) == expected
    assert divergence.audit_sources(spark_empty).count() == 0


def test_pair_prices_are_exact_for_very_large_counts():
    counts = np.array([[10**13, 0, 5], [3, 10**12, 5]])
    totals = counts.sum(axis=1) + 6
    p = [[1 + 10**9 * (int(c) + 2) // int(t) for c in row] for row, t in zip(counts, totals, strict=True)]
    assert divergence.price_pairs(counts, totals)[0, 1] == sum((a - b) ** 2 // (a + b) for a, b in zip(*p, strict=True))


def _phrases(rows, least, best, covered):
    """The phrases by plain counting of all runs of up to three words."""
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes["und" if lang is None else lang] += len(words)
            counts["und" if lang is None else lang].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    for lang, count in counts.items():
        chosen = []
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in candidates.items():
            if len(p) == 3:
                longer[p[:2]], longer[p[1:]] = max(longer[p[:2]], a), max(longer[p[1:]], a)
        for p, a in candidates.items():
            score, _, left, right = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            if not (longer[p] and 100 * longer[p] >= covered * a):
                chosen.append((score, a, " ".join(p), left, right))
        chosen.sort(key=lambda x: (-x[0], -x[1], x[2].encode()))
        out += [(lang, rank, p, a, left, right, sizes[lang], score) for rank, (score, a, p, left, right) in enumerate(chosen[:best], 1)]
    return out


def _phrase_rows():
    rng = random.Random(9)
    vocabulary = ["the", "New", "york", "CITY", "é", "漢字", "of", "a-b", "\x01x", "runs"]
    joins = [" ", " ", " ", " ", "\t", ", ", "\n", ".", "  "]
    text = lambda: "".join(rng.choice([*vocabulary, "new york city", "of the"]) + rng.choice(joins) for _ in range(rng.randint(0, 80)))
    rows = [(i, text(), rng.choice(["en", "fr", None]), "a") for i in range(120)]
    rows += [(200, None, "en", "a"), (201, "", "xx", None), (202, "word", "en", "a"), (203, "again " * 3000, "en", "a"), (204, "one two", "yy", "a"), (205, " ,. ", "zz", "a")]
    return [*rows, rows[1]]


@pytest.mark.parametrize("group", [phrases.GROUP, 700, 20])
def test_phrases_equal_plain_counting(spark, spark_empty, monkeypatch, group):
    monkeypatch.setattr(phrases, "GROUP", group)  # small groups make prefixes of two and three words
    rows = _phrase_rows()
    for best in (2000, 7):
        assert Counter(map(tuple, phrases.mine_phrases(_frame(spark, rows), 10, best, 50).collect())) == Counter(_phrases(rows, 10, best, 50))
    assert phrases.mine_phrases(spark_empty).count() == 0


def test_packaged_queries_over_the_smallest_tables(spark, odd):
    """The queries themselves, hashes included, on a table with odd rows."""
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "lang", "source").collect()]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = Counter((doc, n, gone, digest(text)) for doc, n, gone, text in _kept_lines(rows, 40, 5))
    assert Counter(map(tuple, queries.deduplicate_lines(spark, odd).collect())) == expected
    assert Counter(map(tuple, queries.audit_document_sources(spark, odd).collect())) == Counter(_audit(rows, 10, 10))
    assert Counter(map(tuple, queries.mine_document_phrases(spark, odd).collect())) == Counter(_phrases(rows, 10, 2000, 50))
