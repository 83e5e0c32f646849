from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mailsift.operators.batches import assign_batches, batch_manifest, batch_preview, next_batch
from mailsift.operators.ordering import prefix_sum


def _candidates(spark, n, store="s"):
    return spark.createDataFrame([(store, i * 3 + 1) for i in range(n)], "store_id string, message_id long")


@pytest.mark.parametrize("n,batches", [(0, 0), (1, 1), (49, 1), (50, 1), (51, 2), (101, 3)])
def test_batch_boundaries(spark, n, batches):
    b = assign_batches(_candidates(spark, n))
    assert b.select("batch_no").distinct().count() == batches
    want = b.groupBy("batch_no").count().orderBy("batch_no").collect()
    totals = spark.createDataFrame([("s", n)], "store_id string, total long")
    found = batch_preview(totals).orderBy("batch_no").collect()
    assert [(r["batch_no"], r["n"]) for r in found] == [tuple(r) for r in want]
    assert [r["running_total"] for r in found] == [min(50 * (i + 1), n) for i in range(batches)]


def test_preview_of_a_very_large_store(spark):
    totals = spark.createDataFrame([("s", 1_000_001), ("t", 2)], "store_id string, total long")
    found = batch_preview(totals)
    assert found.count() == 20_002 == found.select("store_id", "batch_no").distinct().count()
    assert found.agg(F.sum("n"), F.max("running_total"), F.max("batch_no")).first()[:] == (1_000_003, 1_000_001, 20_001)


def test_small_width_matches_row_number(spark):
    # width 4 forces many buckets per store: positions must not change
    rows = [("s", m) for m in (5, 1, 9, 2, 40, 41, 7, 100, 3, 8)] + [("t", m) for m in (2, 13, 4)]
    df = spark.createDataFrame(rows, "store_id string, message_id long")
    got = prefix_sum(df, ["store_id"], "message_id", "pos", None, width=4)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("store_id").orderBy("message_id")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_sum_across_buckets(spark):
    rows = [("s", b, v) for b, v in [(1, 3), (2, 0), (3, 5), (7, 1), (8, 2), (20, 4)]]
    df = spark.createDataFrame(rows, "store_id string, batch_no long, moved long")
    got = {r["batch_no"]: r["run"] for r in prefix_sum(df, ["store_id"], "batch_no", "run", "moved", 2).collect()}
    assert got == {1: 3, 2: 3, 3: 8, 7: 9, 8: 11, 20: 15}


def test_manifest_and_next_batch(spark):
    b = assign_batches(_candidates(spark, 6), size=4)
    man = sorted((r["batch_no"], r["n"], r["ids"]) for r in batch_manifest(b).collect())
    assert man == [(1, 4, "1,4,7,10"), (2, 2, "13,16")]
    first = sorted(r["message_id"] for r in next_batch(_candidates(spark, 120), 50).collect())
    assert first == [i * 3 + 1 for i in range(50)]
