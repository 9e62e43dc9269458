"""Each operator against a brute-force version on small made-up rows, odd ones included."""

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwise.llm import decontamination, jaccard, licences, mixing, neighbours, passages, pii, quality, sharding, tokens, words

SCHEMA = "doc_id long, text string, source string, size string, spans string, _whole string"


def _texts():
    """Random words, copies, a shared passage, personal data that is made up for this test, and odd texts."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    shared = " ".join(rng.choices(words, k=40))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(30)]
    texts += [texts[3], texts[4] + " more", texts[5] + " " + shared, shared + " " + texts[6], shared]
    texts += [None, "", " \n\t", "one", "one", "TWO words", "é ñ 漢字 😀 text", "x " * 3000,
              "mail a.b@c.example.com, call +1 (555) 123-4567 or 10.0.0.256 and 10.0.0.25", "card 4111 1111 1111 1111 and MIT License, the General Public License"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", None, "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[2]], SCHEMA)  # one row twice


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_shards_keep_equal_texts_together_and_number_rows_without_gaps(docs, empty):
    rows = sharding.shard_documents(docs, 4).collect()
    assert len(rows) == docs.count()
    of_text, slots = {}, {}
    for r in rows:
        assert r["size"] == len((r.text or "").encode()) + 1
        of_text.setdefault(r.text or "", set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(len(s) == 1 for s in of_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(empty, 4).count() == 0


def test_capacity_is_the_smallest_possible():
    rng = random.Random(1)
    for _ in range(50):
        sizes = [rng.randint(0, 9) for _ in range(rng.randint(1, 8))]
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(len(sizes) + 1) for b in range(a, len(sizes) + 1))
        assert sharding.smallest_capacity(sizes, 3)[0] == best


def test_mix_repeats_documents_by_their_source_rate(docs, empty):
    rows = mixing.mix_sources(docs, [3, 1, 2]).collect()
    total = sum(len(_words(r.text)) for r in rows)
    targets = {r.source: (r.source_size, r.target) for r in rows}
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * total)
    for r in rows:
        rate = r.target / r.source_size
        assert r["size"] == len(_words(r.text))
        assert int(rate + 1e-9) <= r.copies <= min(2, int(rate) + 1)
    for source, (_, target) in targets.items():
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - target) <= max(r["size"] for r in own) / 2
    copies = mixing.repeat_documents(mixing.mix_sources(docs, [3, 1, 2])).count()
    assert copies == sum(r.copies for r in rows)
    assert mixing.mix_sources(empty, [3, 1, 2]).count() == 0


def test_personal_data_is_found_and_masked(docs, empty):
    found = {r.doc_id: r for r in pii.sanitise(docs).collect()}
    row = next(r for r in found.values() if "mail" in (r.text or ""))
    assert [(s.kind, row.text[s.start : s.end]) for s in row.spans] == [
        ("email", "a.b@c.example.com"), ("ip", "10.0.0.25"), ("phone", "+1 (555) 123-4567")]
    assert row.clean_text == "mail [EMAIL], call [PHONE] or 10.0.0.256 and [IP]"
    assert all(r.clean_text == (r.text or "") for r in found.values() if not r.spans)
    assert pii.sanitise(empty).count() == 0


def test_words_that_stand_only_by_one_value_disclose_it(spark):
    # values made up for this test
    rows = [(i, "zanzibar office 10.1.2.3 today") for i in range(4)] + [(i, f"today office{i} 10.9.9.{i} weather") for i in range(4, 40)]
    found = pii.disclosing_words(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.key, r.word) for r in found.collect() if r.word != "office"} == {(i, "zanzibar") for i in range(4)}


def test_words_disclose_values_of_one_or_two_documents(spark):
    # people and values made up for this test
    rows = [(0, "Bo Li of room 4711 " + "sees the city " * 20 + "bo.li@example.com"), (1, "Ada has the card 4111 1111 1111 1111"), (2, "the city of Ada: 4111-1111-1111-1111")]
    rows += [(i, "the city has room of card sees") for i in range(3, 1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.key, r.word) for r in pii.disclosing_words(docs).collect()} == {(0, "bo"), (0, "li"), (0, "4711"), (1, "ada"), (2, "ada")}
    found = {r.doc_id: r for r in pii.sanitise(docs).filter("doc_id < 3").collect()}
    assert found[0].clean_text == "[WORD] [WORD] of room [WORD] " + "sees the city " * 20 + "[EMAIL]"
    assert [found[0].text[s.start : s.end] for s in found[0].spans] == ["bo.li@example.com", "Bo", "Li", "4711"]
    assert found[1].clean_text == "[WORD] has the card [CARD]"


def test_similar_documents_link_as_in_all_pairs(docs, empty):
    rows = {r.doc_id: r for r in jaccard.link_documents(docs, shingle=3, percent=90).collect()}
    sets = {}
    for r in docs.collect():
        w = [x.lower() for x in _words(r.text)]
        sets[r.doc_id] = {tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set())
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert {k: (r.n_shingles, r.component_id) for k, r in rows.items()} == {k: (len(sets[k]), group[k]) for k in sets}
    assert jaccard.link_documents(empty).count() == 0


def test_trie_finds_what_pairwise_comparison_finds():
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 1000, 60)).astype(np.uint64)
    others = [np.unique(np.concatenate([base[rng.random(len(base)) < p], rng.integers(0, 1000, n).astype(np.uint64)])) for p in (1, 0.95, 0.8, 0.3) for n in range(9)]
    want = {i for i, o in enumerate(others) if 100 * len(np.intersect1d(base, o)) >= 80 * len(np.union1d(base, o))}
    assert 0 < len(want) < len(others)
    assert set(jaccard.similar_in_trie(base, [o.astype(">u8").tobytes() for o in others], 80)) == want


def test_codes_give_any_id_back():
    ids = np.random.default_rng(0).integers(0, 1 << 26, 5000).astype(np.uint32) >> np.random.default_rng(1).integers(0, 26, 5000).astype(np.uint32)
    codes = tokens.Codes(tokens.encode_ids(ids))
    assert (codes.all() == ids).all()
    assert [codes[i] for i in range(0, 5000, 37)] == ids[::37].tolist()
    assert len(tokens.Codes(tokens.encode_ids(ids[:0]))) == 0


def test_tokens_equal_those_of_whole_texts(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    marked = ["a <|endoftext|> b", "end<|endoftext|><|endoftext|>next  <|endoftext|>", "<|endoftext", "|> cut"]  # made up for this test
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(marked)], "doc_id long, text string"))
    tokens.write_tokens(docs, str(tmp_path / "t"), file)
    rows = sorted(tokens.read_tokens(spark, str(tmp_path / "t"), with_ids=True).collect(), key=lambda r: r.start)
    whole, start = Tokenizer.from_file(file), 0
    for r, d in zip(rows, sorted(docs.collect(), key=lambda d: d.doc_id), strict=True):
        assert (r.doc_id, r.start, r.ids) == (d.doc_id, start, [*whole.encode(d.text or "", add_special_tokens=False).ids, 2])
        start += r.n_tokens
    tokens.write_tokens(empty, str(tmp_path / "none"), file)
    assert tokens.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_added_tokens_stay_whole_with_what_they_depend_on():
    import pyarrow as pa
    from tokenizers import AddedToken, Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole.add_tokens([AddedToken("<mask>", lstrip=True, rstrip=True), AddedToken("unit", single_word=True), AddedToken("two words 2")])
    texts = ["fill  <mask>  here", "unit1 unit unit-2 subunit", "in two words 2x", "<ma", "sk> one"]  # made up for this test
    ids, ends = tokens.encode_texts(tokens._Encoder(whole.to_str().encode()), pa.array(texts), None)
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_quality_is_learnt(spark, empty):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    out = quality.held_out(F.col("doc_id"))
    machine = quality.fit(docs, labels.filter(~out))
    rows = quality.score_quality(docs, machine).join(labels.filter(out), "doc_id").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert quality.score_quality(empty, machine).count() == 0


def test_nearest_equals_brute_force_among_usable_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 16))
    vectors[10:20] = vectors[0]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    rows = [*((i, v.tolist()) for i, v in enumerate(vectors)), *((300 + i, v) for i, v in enumerate(odd))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 300, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        hits += len(set(np.lexsort((np.arange(300), -score))[:5].tolist()) & set(found[q].values()))
    assert hits >= 27
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


def test_each_length_and_magnitude_of_vectors_finds_its_nearest(spark):
    rng = np.random.default_rng(8)
    vectors = [[1.0, 2.0, 3.0]] + [(rng.normal(size=n) * 10.0**power).tolist() for n in (3, 8) for power in (-200, 0, 200) for _ in range(20)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=3).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = [np.array(v) / np.abs(v).max() for v in vectors]
    unit = [v / np.linalg.norm(v) for v in unit]
    for q in range(0, len(vectors), 20):
        score = {i: float(v @ unit[q]) for i, v in enumerate(unit) if i != q and len(v) == len(unit[q])}
        best = sorted(score, key=lambda i: (-score[i], i))[:3]
        assert [i for i, _ in found[q]] == best
        assert [s for _, s in found[q]] == pytest.approx([score[i] for i in best])


def test_contamination_equals_a_window_search(spark, docs, empty):
    texts = _texts()
    items = spark.createDataFrame([(1, texts[34]), (2, texts[3]), (3, "TWO words"), (4, ""), (5, None)], "item_id long, text string")
    windows = {}
    for r in items.collect():
        w = _plain(r.text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(str(r.item_id))
    for r in decontamination.find_contamination(docs, items).collect():
        w, hit, names = _plain(r.text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names |= windows[tuple(w[i : i + n])]
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(names))
        spaced = [f" {' '.join(_plain(i.text))} " for i in items.collect()]
        longest = max([len(k) for k in windows for i in range(len(w) - len(k) + 1) if tuple(w[i : i + len(k)]) == k], default=0)
        while longest >= 13 and any(f" {' '.join(w[i : i + longest + 1])} " in s for s in spaced for i in range(len(w) - longest)):
            longest += 1
        assert r.longest_match == longest
    assert decontamination.find_contamination(empty, items).count() == 0
    assert decontamination.find_contamination(docs, items.limit(0)).filter("n_hit > 0").count() == 0


def test_a_word_repeated_without_end_is_no_burden(spark):
    docs = spark.createDataFrame([(1, "la " * 1_000_000), (2, "so la la " + "la " * 20 + "so")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "la " * 1000), ("b", "oh " + "la " * 500)], "item_id string, text string")
    rows = {r.doc_id: r for r in decontamination.find_contamination(docs, items).collect()}
    assert [(r.n_words, r.n_hit, r["items"], r.longest_match) for r in (rows[1], rows[2])] == [(1_000_000, 1_000_000, ["a", "b"], 1000), (24, 22, ["a", "b"], 22)]


def test_repeated_passages_equal_a_window_search(docs, empty):
    first, rows = {}, {r.doc_id: _words(r.text) for r in docs.collect()}
    for k in sorted(rows):
        for i in range(len(rows[k]) - 12):
            first.setdefault(tuple(rows[k][i : i + 13]), k)
    for r in passages.remove_repeats(docs).collect():
        w = rows[r.doc_id]
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < r.doc_id for j in range(i, i + 13)}
        assert r.kept_text == " ".join(x for i, x in enumerate(w) if i not in gone)
        assert {j for s in r.removed for j in range(s.start, s.end)} == gone
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
    assert passages.remove_repeats(empty).count() == 0


def test_licence_phrases_are_all_found(docs, empty):
    for r in licences.scan_licences(docs).collect():
        w = _plain(r.text)
        want = {(p.label, i) for p in licences.PHRASES for i in range(len(w)) if w[i : i + len(p.key.split())] == p.key.split()}
        assert {(m.label, m.start) for m in r.matches} == want
        assert r.score == (1.0 if want else 0.0)
    assert licences.scan_licences(empty).count() == 0


def test_notices_need_their_words_and_yield_to_longer_ones(spark):
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
    want = {
        "Text licensed under CC BY-NC 4.0": {"cc-by-nc"},
        "Text licensed under CC BY 4.0": {"cc-by"},
        "One is licensed under CC BY, one licensed under CC BY-NC": {"cc-by", "cc-by-nc"},
        "He wrote about the GNU General Public License": {"gpl"},
        gpl: {"gpl", "gpl-notice"},
        "Licensed under the Apache License, Version 2.0": {"apache", "apache-notice"},
    }
    found = licences.scan_licences(spark.createDataFrame([(t,) for t in want], "text string")).collect()
    assert {r.text: {m.label for m in r.matches} for r in found} == want


def test_hashes_do_not_depend_on_neighbours():
    import pyarrow as pa

    from tripwise.llm.words import read_words

    texts = _texts()
    together = read_words(pa.array(texts, pa.string()))
    alone = np.concatenate([read_words(pa.array([t], pa.string())).hash for t in texts])
    assert (together.hash == alone).all()
    assert len(set(together.hash.tolist())) == len({hashlib.sha256(w.encode()).digest() for t in texts for w in _words(t)})


def test_hashing_words_takes_little_memory_beside_the_text():
    data, start = np.zeros(8 << 20, np.uint8), np.arange(0, 8 << 20, 64)
    words.process_cache("powers").pop("tables", None)
    tracemalloc.start()
    words.hash_ranges(data, start, start + 64)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 24 << 20
