"""Connected components of a graph too large for one machine.

Each round lets every node follow its smallest neighbour and contracts the
graph accordingly, so the number of remaining edges falls quickly.  Rounds
are written to the shared work folder, which keeps the lineage short and lets
a run survive lost executors.  Node numbers should be hashes: their random
order keeps the number of rounds small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.config import new_work_dir


def written(frame: DataFrame, label: str) -> DataFrame:
    """The frame, written to the shared work folder and read again."""
    path = new_work_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows of (node, root) for every node of ``edges`` (a, b: bigint).

    Repeated edges and loops are allowed; rows with nulls are ignored.  The
    root is one node of the component.  No edges give no rows.
    """
    edges = written(edges.where("a is not null and b is not null").select("a", "b").distinct(), "edges")
    found = None
    while True:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root"))
        step = written(step, "component-step")
        if found is None:
            found = step
        else:
            later = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            found = found.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        left, right = (step.select(F.col("node").alias(x), F.col("root").alias(f"{x}_root")) for x in "ab")
        merged = edges.join(left, "a").join(right, "b").where("a_root != b_root")
        edges = written(merged.select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            return found
