"""The operators over a folder of tables, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import (
    decontamination,
    divergence,
    jaccard,
    licences,
    lines,
    mixing,
    neighbours,
    passages,
    phrases,
    pii,
    quality,
    sharding,
    tokens,
)
from tripwise.llm.tables import read_folder_table
from tripwise.session import new_run_dir


def _joined(items: Column) -> Column:
    return F.array_join(items, ",")


def _sha256(items: Column) -> Column:
    return F.sha2(items.cast("binary"), 256)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix of 150% of all words, sources weighed 3, 1, 2 in turn."""
    mixed = mixing.mix_sources(read_folder_table(spark, folder, "documents"), [3, 1, 2], share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document by kind, and the words that would disclose it."""
    found = pii.sanitise(read_folder_table(spark, folder, "documents")).select("doc_id", "spans")
    written = lambda spans: _joined(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, _sha256(written(base)).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written as directly addressable codes and read back."""
    path = new_run_dir(spark, "tokens")
    tokens.write_tokens(read_folder_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokens.read_tokens(spark, path)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document from labels outside the held-out fold."""
    docs = read_folder_table(spark, folder, "documents")
    labels = read_folder_table(spark, folder, "labels").filter(~quality.held_out(F.col("doc_id")))
    scored = quality.score_quality(docs.select("doc_id", "text"), quality.fit(docs, labels))
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def shard_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, equal texts together."""
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    placed = sharding.shard_documents(read_folder_table(spark, folder, "documents").withColumn("text_crc32", crc), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold 13-word passages of benchmark items, and how much of them."""
    found = decontamination.find_contamination(read_folder_table(spark, folder, "documents").select("doc_id", "text"), read_folder_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), _sha256(_joined(F.col("items"))).alias("items_sha256"),
                        "contaminated", "longest_match")


def find_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of each document."""
    found = licences.scan_licences(read_folder_table(spark, folder, "documents").select("doc_id", "text"))
    phrases = F.array(*[F.lit(p.label) for p in licences.PHRASES])
    base = F.filter("matches", lambda m: F.array_contains(phrases, m["label"]))
    starts = F.transform(base, lambda m: m["start"])
    labels = lambda matches: _joined(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))))
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest(read_folder_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def deduplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 13-word passages that an earlier document has."""
    kept = passages.remove_repeats(read_folder_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept_text")).alias("kept_sha256"))


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.9 of their three-word shingles."""
    linked = jaccard.link_documents(read_folder_table(spark, folder, "documents").select("doc_id", "text"), shingle=3, percent=90)
    return linked.select("doc_id", "n_shingles", "component_id")


def audit_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the ten terms that set each source apart most."""
    return divergence.audit_sources(read_folder_table(spark, folder, "documents"), documents=10, best=10)


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines of 40 characters or more that five documents share."""
    kept = lines.drop_repeated_lines(read_folder_table(spark, folder, "documents").select("doc_id", "text"), shortest=40, documents=5)
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("kept_text")).alias("kept_sha256"))


def mine_document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language that stand together most for how often their parts occur."""
    return phrases.mine_phrases(read_folder_table(spark, folder, "documents"), least=10, best=2000, covered=50)
