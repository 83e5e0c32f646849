"""Positions and running totals within a store that do not put a whole
store into one task.

A window ``partitionBy("store_id").orderBy(...)`` sends every row of a store
to a single task; with one store holding a large share of all messages that
task becomes the job.  The helpers here split each store into fixed-width
ranges of the ordering key ("buckets"):

1. rows are counted (or summed) per (store, bucket) with map-side partial
   aggregation;
2. a small window over those per-bucket totals gives each bucket the total of
   all earlier buckets of its store (the offset);
3. a window partitioned by (store, bucket) numbers or sums rows inside each
   bucket, and the offset is added.

A bucket holds at most ``width`` distinct key values, so no window partition
grows with the size of a store.  The per-bucket table has one row per
non-empty bucket and is joined back on (store, bucket); Spark broadcasts it
when its measured size allows (adaptive execution) and sort-merges it
otherwise.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of one ordering-key range.  Message ids within a store are unique,
# so a bucket holds at most this many rows.
DEFAULT_WIDTH = 1 << 20

_BUCKET = "_order_bucket"
_OFFSET = "_order_offset"
_TOTAL = "_bucket_total"


def prefix_sum(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    output_col: str,
    value_col: str | None = None,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``output_col``: the running sum of ``value_col`` (or the running
    row count when ``value_col`` is None) within ``partition_cols``, in
    ascending ``order_col``, current row included.

    ``order_col`` must be a non-null integer; with ``value_col`` None and
    ``order_col`` unique within each partition the result is the 1-based
    position of the row (a ``row_number`` without a per-store task).
    """
    parts = list(partition_cols)
    # Integer division keeps the bucket exact for any 64-bit key.
    keyed = df.withColumn(_BUCKET, F.expr(f"`{order_col}` div {int(width)}"))
    value = F.lit(1).cast("long") if value_col is None else F.col(value_col).cast("long")

    # Totals are summed before any shuffle, so only one row per bucket and
    # task moves for them; the rows themselves move once, for the window.
    totals = keyed.groupBy(*parts, _BUCKET).agg(F.sum(value).alias(_TOTAL))
    before = Window.partitionBy(*parts).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts, _BUCKET, F.coalesce(F.sum(_TOTAL).over(before), F.lit(0)).alias(_OFFSET)
    )

    inside = Window.partitionBy(*parts, _BUCKET).orderBy(order_col)
    if value_col is None:
        running = F.row_number().over(inside).cast("long")
    else:
        running = F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return (
        keyed.join(offsets, [*parts, _BUCKET], "left")
        .withColumn(output_col, running + F.col(_OFFSET))
        .drop(_BUCKET, _OFFSET)
    )
