"""Consumer positions: start at the end, then deliver each record once."""

import pytest
from pyspark.sql import functions as F

from tripwise.plans.consuming import consume_search_responses
from tripwise.schemas import MESSAGES
from tripwise.sources import positions
from tripwise.sources.tables import read_table
from tripwise.streaming.runner import read_batches


def test_runs_never_deliver_a_record_twice(spark, tmp_path, sf01):
    log = read_table(spark, sf01, "response_log")
    cut = log.approxQuantile("offset", [0.5], 0.0)[0]
    early, late = log.where(F.col("offset") <= cut), log
    root = str(tmp_path / "pos")
    assert positions.deliver(early, root).count() == 0
    second = positions.deliver(late, root)
    keys = [(r.partition, r.offset) for r in second.collect()]
    want = late.join(early.groupBy("partition").agg(F.max("offset").alias("m")), "partition").where(
        F.col("offset") > F.col("m")).select("partition", "offset").distinct()
    assert sorted(keys) == sorted(map(tuple, want.collect()))
    assert len(keys) == len(set(keys))
    assert positions.deliver(late, root).count() == 0


def test_consumer_parses_and_quarantines(spark, tmp_path, sf01):
    log = read_table(spark, sf01, "response_log")
    cut = log.approxQuantile("offset", [0.3], 0.0)[0]
    root = str(tmp_path / "reader")
    assert consume_search_responses(log.where(F.col("offset") <= cut), root).count() == 0
    rows = consume_search_responses(log, root).collect()
    assert rows and all(r.n_hotels is not None for r in rows)
    assert consume_search_responses(log, root).count() == 0


def _write(spark, folder, records):
    rows = [("search_responses", p, o, None, None, b"{}") for p, o in records]
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def _found(df):
    return sorted((r.partition, r.offset) for r in df.collect())


def test_an_empty_log_delivers_nothing_and_commits_no_position(spark, tmp_path):
    empty = spark.createDataFrame([], MESSAGES)
    root = str(tmp_path / "pos")
    assert positions.deliver(empty, root).count() == 0
    assert positions.deliver(empty, root).count() == 0
    assert positions.committed_position(spark, root) is None


def test_a_stop_before_the_commit_loses_and_repeats_nothing(spark, tmp_path, sf01):
    log = read_table(spark, sf01, "response_log")
    cut = log.approxQuantile("offset", [0.3], 0.0)[0]
    # one payload is damaged on purpose for this test
    last = log.orderBy(F.desc("offset")).limit(1)
    log = log.unionByName(last.withColumns({"offset": F.col("offset") + 1, "value": F.lit("{broken").cast("binary")}))
    root = str(tmp_path / "reader")
    consume_search_responses(log.where(F.col("offset") <= cut), root)
    shown = []

    def stop(rows):
        shown.append(sorted((r.partition, r.offset) for r in rows.collect()))
        raise RuntimeError("stopped")

    for _ in range(2):
        with pytest.raises(RuntimeError):
            consume_search_responses(log, root, stop)
    rows = consume_search_responses(log, root).collect()
    assert shown == [sorted((r.partition, r.offset) for r in rows)] * 2

    broken = last.select("partition", F.col("offset") + 1).first()
    assert [(r.partition, r.offset) for r in read_batches(spark, f"{root}/rejects").collect()] == [tuple(broken)]
    assert consume_search_responses(log, root).count() == 0
