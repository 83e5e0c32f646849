"""Cutting a job's candidates into batches of a fixed size per store.

Candidates are numbered per store by ascending ``message_id``; candidate
``n`` is in batch ``(n - 1) div size + 1``.  So every batch but a store's last
holds exactly ``size`` rows, and 0, 1, 49, 50, 51 and 101 candidates give 0,
1, 1, 1, 2 and 3 batches of 50.  Batches are labels on one pass over a
snapshot, not repeated queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.ordering import DEFAULT_WIDTH, prefix_sum

BATCH_SIZE = 50


def assign_batches(candidates: DataFrame, size: int = BATCH_SIZE, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``batch_no`` (BIGINT, from 1) to distinct candidate rows."""
    numbered = prefix_sum(candidates, ["store_id"], "message_id", "_position", None, width)
    return numbered.withColumn(
        "batch_no", (F.floor((F.col("_position") - 1) / F.lit(size)) + 1).cast("long")
    ).drop("_position")


def next_batch(candidates: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """The ``size`` lowest-id candidates of each store.

    A ranking filter ``row_number() <= size`` lets Spark insert a partial
    per-partition limit before the shuffle (window group limit), so at most
    ``size`` rows per store and map task are shuffled however large the store.
    """
    w = Window.partitionBy("store_id").orderBy("message_id")
    return (
        candidates.select("store_id", "message_id")
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= size)
        .drop("_rank")
    )


def batch_manifest(batched: DataFrame) -> DataFrame:
    """Per store and batch: ``n`` rows and ``ids``, the ascending ids joined
    by ',' (what one batched move is handed).  A batch holds at most the
    batch size of ids, so the list is bounded."""
    return batched.groupBy("store_id", "batch_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list("message_id")), lambda x: x.cast("string")),
            ",",
        ).alias("ids"),
    )


#: Batches that one row is expanded into at a time.
_BLOCK = 10_000


def batch_preview(totals: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Dry-run counts per store and batch, from the number of candidates per
    store (store_id, total): ``batch_no``, ``n`` and ``running_total``.

    Every batch but a store's last is full, so no candidate needs a number.
    A store becomes blocks of batches first and then batches, so the largest
    one doesn't expand in a single row.
    """
    last = F.ceil(F.col("total") / size).cast("long")
    blocks = totals.where("total > 0").select(
        "store_id", "total", last.alias("_last"), F.explode(F.sequence(F.lit(0), F.floor((last - 1) / _BLOCK))).alias("_block")
    )
    first = F.col("_block") * _BLOCK + 1
    batches = blocks.select("*", F.explode(F.sequence(first, F.least(first + _BLOCK - 1, "_last"))).alias("batch_no"))
    done = F.least(F.col("batch_no") * size, "total")
    return batches.select("store_id", "batch_no", (done - (F.col("batch_no") - 1) * size).alias("n"), done.alias("running_total"))
