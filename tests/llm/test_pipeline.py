"""Stages of the corpus pipeline on small made-up rows."""

import random

import corpus_pipeline


def test_similar_documents_leave_one_row_whatever_their_ids(spark):
    rng = random.Random(3)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(900)}" for _ in range(60)) for _ in range(5))
    rows = [(1, a), (1, a), (2, a + " more"), (3, b), (3, c), (None, d), (None, d), (None, e), (None, b + " more"), (4, None), (5, ""), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_similar_documents(spark, docs, "").collect()
    order = lambda rows: sorted(rows, key=str)
    assert order((r.doc_id, r.text) for r in kept) == order([(1, a), (3, b), (3, c), (None, d), (None, e), (4, None), (5, ""), (None, None)])
    assert corpus_pipeline.keep_one_of_similar_documents(spark, docs.limit(0), "").count() == 0


def _rows(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_documents_with_benchmark_passages_leave(spark, tmp_path):
    passage = " ".join(f"p{i}" for i in range(15))
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = _rows(spark, [(1, "see " + passage, "s"), (2, "p1 p2 p3", "s"), (3, passage + " word" * 400, "s"), (4, None, None)])
    kept = corpus_pipeline.drop_benchmark_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]


def test_mixed_documents_are_all_encoded_in_order(spark):
    docs = _rows(spark, [(i, f"text number {i} " * (i % 5), f"s{i % 3}") for i in range(60)])
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    copies = sorted(r.doc_id for r in mixed.collect())
    encoded = sorted(corpus_pipeline.encode(spark, mixed, "").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in encoded] == copies
    ends = [r.start + r.n_tokens for r in encoded]
    assert [r.start for r in encoded] == [0, *ends[:-1]]
