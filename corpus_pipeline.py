"""Prepare a corpus for language-model training in five steps over the ``documents`` table.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the columns of
``documents``; the last returns one row for each encoded document. Null and empty texts pass
every stage, rows that repeat leave the second stage once, with or without an id, and an
empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import decontamination, jaccard, mixing, quality, tokens
from tripwise.llm.tables import read_folder_table, saved
from tripwise.session import new_run_dir

# Documents that score below this are rejected.
LEAST_QUALITY = 0.3
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` rejects. Texts without a word are not judged."""
    labels = read_folder_table(spark, folder, "labels").filter(~quality.held_out(F.col("doc_id")))
    scored = quality.score_quality(docs, quality.fit(docs, labels))
    return scored.filter((F.col("score") >= LEAST_QUALITY) | ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")).select(*COLUMNS)


def keep_one_of_similar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by similar five-word shingles.

    Rows are told apart by id and text, so different texts under one id, or without one, are
    judged each on its own. Documents without an id come last in their group.
    """
    told = docs.select(*COLUMNS, F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.col("doc_id").isNull(), F.coalesce("text", F.lit(""))).alias("row"))
    keys = told.select(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row").alias("key"), "text")
    linked = jaccard.link_documents(keys, shingle=5, percent=80, key="key")
    kept = linked.filter("key.row = component_id.row").select("key.row").distinct()
    return told.join(kept, "row", "left_semi").dropDuplicates(["row"]).select(*COLUMNS)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which at least one word in 20 lies in a passage of a benchmark item."""
    found = decontamination.find_contamination(docs, read_folder_table(spark, folder, "benchmark"))
    return found.filter(~F.col("contaminated")).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    return mixing.repeat_documents(mixing.mix_sources(docs, [3, 1, 2])).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token ids as directly addressable codes; one row for each document, read from them."""
    path = new_run_dir(spark, "tokens")
    tokens.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokens.read_tokens(spark, path)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_similar_documents),
    ("decontamination", drop_benchmark_documents),
    ("mixing", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each stage's result is written and read again."""
    docs = read_folder_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
