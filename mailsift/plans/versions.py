"""Versions of the messages table that share unchanged data.

Messages are stored in slices: ranges of ids of one store stay together, and a
number of slices fixed at the first version holds them all.  A job that moves
messages rewrites the slices holding them; the new version's manifest lists
these and, for the rest, what earlier versions wrote.  Nothing is changed or
removed, so earlier versions stay readable.  Moved messages come first in the
files of their slice, so that reading the moves of a version skips the others.

    data/<written by>/slice=<number>/*.parquet
    versions/version=<number>/                 the manifest, written last

A version exists once its manifest does.  Data of a run that was stopped before
is never listed; a new run writes under a new name.  One writer at a time may
publish; readers need no coordination.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.operators.actions import MOVED, apply_moves
from mailsift.sources.tables import MAIL_TABLES

#: Message ids of a store that share a slice.
RANGE_IDS = 1 << 12
#: Rows of a slice, about: some 100 MB of Parquet.
SLICE_ROWS = 4_000_000
#: Small tables have this many slices too, so that they share data as well.
LEAST_SLICES = 16

#: Parts of a slice that tasks gather by themselves when it is first written.
SLICE_PARTS = 8
#: Moves that are sent to every task in one run: some 100 MB.
MOVES_AT_ONCE = 1_000_000

_MANIFEST = "slice int, slices int, written_by string"
#: What is stored of a message: also whether the version that wrote it moved it.
_WITH_MOVES = T.StructType([*MAIL_TABLES["messages"], T.StructField("moved", T.BooleanType()), T.StructField("from_mailbox_id", T.LongType())])


def slice_of(slices: int) -> Column:
    """The slice of a message row."""
    return F.pmod(F.xxhash64("store_id", F.expr(f"message_id div {RANGE_IDS}")), F.lit(slices)).cast("int")


@dataclass(frozen=True)
class MessageVersions:
    """The versions stored in one folder, which only this class writes to."""

    spark: SparkSession
    folder: str

    def publish_first(self, messages: DataFrame, slices: int | None = None) -> None:
        """Store the distinct rows of ``messages`` as version 0."""
        slices = slices or messages.count() // SLICE_ROWS + LEAST_SLICES
        # Equal rows share a part of a slice, so one shuffle finds them and
        # gathers the slices.
        part = F.pmod(F.expr(f"message_id div {RANGE_IDS}"), F.lit(SLICE_PARTS))
        placed = messages.withColumns({"slice": slice_of(slices), "part": part}).repartition("slice", "part").distinct().drop("part")
        name = self._write(placed.withColumns({"moved": F.lit(False), "from_mailbox_id": F.lit(None).cast("bigint")}))
        # The names of the files tell which slices there are; no row is read for that.
        files = self.spark.read.schema(MAIL_TABLES["messages"]).parquet(self._data(name)).inputFiles()
        stored = sorted({int(re.search(r"/slice=(\d+)/", file)[1]) for file in files})
        # A row of no slice keeps their number, even for an empty table.
        self._list(0, self.spark.createDataFrame([(-1, slices, ""), *((number, slices, name) for number in stored)], _MANIFEST))

    def publish_moves(self, version: int, actions: DataFrame) -> int:
        """Apply the moves of a stored action table to a version and store the
        result as the next one, whose number is returned.

        Slices are rewritten where they are: tasks get the moves, not the
        messages, sent to them.  Many moves take several runs over some slices
        each, so that those of one run fit into memory.
        """
        manifest = self._manifest(version)
        slices = manifest.first().slices
        moved = actions.where(F.col("status") == MOVED).withColumn("slice", slice_of(slices))
        # One row for each slice, as in the manifest.
        touched = moved.groupBy("slice").count().join(manifest.select("slice"), "slice", "left_semi").orderBy("slice").collect()
        runs, moves = [], MOVES_AT_ONCE
        for row in touched:
            if moves + row["count"] > MOVES_AT_ONCE:
                runs.append([])
                moves = 0
            runs[-1].append(row["slice"])
            moves += row["count"]
        written = []
        for run in runs:
            here = F.col("slice").isin(run)
            rows = self._rows(manifest.where(here)).withColumn("from_mailbox_id", F.col("mailbox_id"))
            changed = apply_moves(rows, F.broadcast(moved.where(here).select("store_id", "message_id", "to_mailbox_id", "status")))
            left = ~F.col("mailbox_id").eqNullSafe(F.col("from_mailbox_id"))
            changed = changed.withColumns({"slice": slice_of(slices), "moved": left})
            name = self._write(changed.sortWithinPartitions("slice", F.desc("moved")))
            written += [(number, slices, name) for number in run]
        kept = manifest.where(~F.col("slice").isin([row["slice"] for row in touched]))
        self._list(version + 1, kept.unionByName(self.spark.createDataFrame(written, _MANIFEST)))
        return version + 1

    def _data(self, name: str) -> str:
        return f"{self.folder}/data/{name}"

    def _write(self, rows: DataFrame) -> str:
        """Store rows by their slice under a new name, which is returned."""
        name = uuid.uuid4().hex
        rows.write.partitionBy("slice").option("compression", "zstd").parquet(self._data(name))
        return name

    def _list(self, version: int, manifest: DataFrame) -> None:
        manifest.coalesce(1).write.mode("errorifexists").parquet(self._listing(version))

    def _listing(self, version: int) -> str:
        return f"{self.folder}/versions/version={version}"

    def _manifest(self, version: int) -> DataFrame:
        return self.spark.read.schema(_MANIFEST).parquet(self._listing(version))

    def _rows(self, manifest: DataFrame, schema: T.StructType = MAIL_TABLES["messages"]) -> DataFrame:
        """The messages in the listed slices.  The list goes to the driver: it
        names folders to read, one for some 100 MB each."""
        paths = [f"{self._data(part.written_by)}/slice={part.slice}" for part in manifest.where("slice >= 0").collect()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, version: int) -> DataFrame:
        """The whole messages table as of a version."""
        return self._rows(self._manifest(version))

    def moves(self, version: int) -> DataFrame:
        """What changed from the version before: (store_id, message_id,
        from_mailbox_id, to_mailbox_id).  Reads only the first rows of rewritten
        slices, which say where a message was before."""
        new = self._manifest(version).join(self._manifest(version - 1), ["slice", "written_by"], "left_anti")
        return self._rows(new, _WITH_MOVES).where("moved").select(
            "store_id", "message_id", "from_mailbox_id", F.col("mailbox_id").alias("to_mailbox_id")
        )
