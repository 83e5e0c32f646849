"""Packing tokenised documents into sequences of fixed capacity.

A grouping genetic algorithm packs shards of a few thousand pieces each.  An
individual is a complete packing.  Crossover injects whole well-filled
sequences of one parent into the other, drops the sequences that hold the
same pieces, and puts the displaced pieces back by best fit, largest first.
Several islands evolve each shard; between epochs the best packing of each
island migrates to the next one.  Shards are cut by a hash of the row, so
neither long documents nor repeated ones gather in one task.

Null and empty texts consist of the end token alone.  A null doc_id is kept.
Repeated rows are packed once for each row.  Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.components import written
from mailsift.llm.vocabularies import RANKS_FILE, piece_ids, vocabulary_path
from mailsift.llm.words import mix

CAPACITY = 2048
#: Pieces of a shard, on average.
SHARD_PIECES = 4000
ISLANDS = 2
POPULATION = 6
CROSSOVERS = 30


def cut_pieces(documents: DataFrame, capacity: int = CAPACITY, end_id: int = 0, vocabulary: str | None = None) -> DataFrame:
    """Rows of doc_id, piece, start, length and ids_crc32.  Each document is
    followed by ``end_id``; only those longer than ``capacity`` are cut, and
    of their pieces only the first may be shorter."""
    path = vocabulary_path(RANKS_FILE, vocabulary)
    end = np.array([end_id], "<u2").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, count = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                rows, pieces, starts, lengths, sums = [], [], [], [], []
                for row, found in enumerate(piece_ids(path).of(part.column("text").to_pylist())):
                    ids = np.frombuffer(found + end, "<u2").astype("<u4")
                    at = 0
                    for piece in range(-(-len(ids) // capacity)):
                        stop = len(ids) - (-(-(len(ids) - at) // capacity) - 1) * capacity
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(at)
                        lengths.append(stop - at)
                        sums.append(zlib.crc32(ids[at:stop]))
                        at = stop
                salt = mix(np.arange(count, count + len(rows), dtype=np.uint64) + np.uint64(task << 40)).view(np.int64)
                count += len(rows)
                numbers = [pa.array(values, pa.int64()) for values in (pieces, starts, lengths, sums)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows, pa.int64())), *numbers, pa.array(salt)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "salt"],
                )

    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(cut, "doc_id bigint, piece bigint, start bigint, length bigint, ids_crc32 bigint, salt bigint")


def best_fit(sizes: np.ndarray, order: np.ndarray, place: np.ndarray, gaps: np.ndarray, capacity: int) -> int:
    """Put the pieces of ``order``, one after the other, where they leave the
    least room.  ``place`` gets their sequences; ``gaps`` is the room in the
    existing ones.  Returns the number of sequences."""
    with_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    for sequence, gap in enumerate(gaps.tolist()):
        with_gap[gap].append(sequence)
    used, count = sum(1 << gap for gap in range(1, capacity + 1) if with_gap[gap]), len(gaps)
    found = []
    for size in sizes[order].tolist():
        fitting = used >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            sequence = with_gap[gap].pop()
            if not with_gap[gap]:
                used ^= 1 << gap
        else:
            gap, sequence = capacity, count
            count += 1
        gap -= size
        if gap:
            with_gap[gap].append(sequence)
            used |= 1 << gap
        found.append(sequence)
    place[order] = found
    return count


class Island:
    """A population of packings of the same pieces."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: int, migrants: list[np.ndarray]):
        self.sizes, self.capacity = sizes, capacity
        self.random = np.random.default_rng(seed)
        self.least = -(-int(sizes.sum()) // capacity)
        self.population = list(migrants)

    def quality(self, packing: np.ndarray) -> tuple[int, float]:
        """Few sequences first, then uneven filling, which leaves room that
        can be used."""
        fill = np.bincount(packing, self.sizes)
        return -len(fill), float((fill**2).sum())

    def evolve(self, crossovers: int) -> np.ndarray:
        """The best packing found; stops as soon as none can be better."""
        while len(self.population) < POPULATION and not self._done():
            blur = self.random.uniform(1, 1 + 0.15 * len(self.population), len(self.sizes))
            packing = np.zeros(len(self.sizes), np.int64)
            best_fit(self.sizes, np.argsort(-self.sizes * blur, kind="stable"), packing, np.zeros(0, int), self.capacity)
            self.population.append(packing)
        for _ in range(crossovers):
            if self._done():
                break
            a, b = self.random.choice(len(self.population), 2, replace=False)
            child = self.cross(self.population[a], self.population[b])
            worst = min(range(len(self.population)), key=lambda i: self.quality(self.population[i]))
            if self.quality(child) > self.quality(self.population[worst]):
                self.population[worst] = child
        return max(self.population, key=self.quality)

    def _done(self) -> bool:
        return any(packing.max() + 1 <= self.least for packing in self.population)

    def cross(self, base: np.ndarray, donor: np.ndarray) -> np.ndarray:
        fill = np.bincount(donor, self.sizes)
        well_filled = np.flatnonzero(fill >= np.quantile(fill, 0.5))
        chosen = np.zeros(len(fill), bool)
        chosen[self.random.choice(well_filled, max(1, len(well_filled) // 3), replace=False)] = True
        injected = chosen[donor]
        hit = np.zeros(base.max() + 1, bool)
        hit[base[injected]] = True
        hit[self.random.choice(len(hit), 1 + len(hit) // 50)] = True  # a little room to rearrange
        displaced = np.flatnonzero(hit[base] & ~injected)
        stays = ~hit[base] & ~injected
        child = np.where(stays, base, len(hit) + donor)
        child[displaced] = -1
        kept = np.flatnonzero(child >= 0)
        _, child[kept] = np.unique(child[kept], return_inverse=True)
        gaps = self.capacity - np.bincount(child[kept], self.sizes[kept]).astype(int)
        order = displaced[np.argsort(-self.sizes[displaced], kind="stable")]
        best_fit(self.sizes, order, child, gaps, self.capacity)
        return child


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The rows of ``pieces`` (with ``length`` from 1 to ``capacity`` and an
    evenly spread ``salt``) with sequence_id and offset instead of salt."""
    names = [name for name in pieces.columns if name not in ("salt", "sequence_id", "offset")]
    shards = pieces.count() // SHARD_PIECES + 1
    rows = pieces.select(*names, "salt", F.pmod("salt", F.lit(shards)).alias("shard"))
    lists = written(rows.groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("salt", *names))).alias("pieces")), "shards")
    best = "array<int>"

    def epoch(number: int):
        def evolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                columns = (batch.column(name).to_pylist() for name in ("shard", "island", "lengths", "migrants"))
                for shard, island, lengths, migrants in zip(*columns):
                    own = [np.array(packing, np.int64) for packing in migrants]
                    seed = (shard * ISLANDS + island) * 100 + number
                    found.append(Island(np.array(lengths, np.int64), capacity, seed, own).evolve(CROSSOVERS).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("shard"), batch.column("island"), pa.array(found, pa.list_(pa.int32()))], ["shard", "island", "packing"]
                )

        return evolve

    schema = f"shard bigint, island int, packing {best}"
    islands = lists.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.col("pieces.length").alias("lengths"),
    )
    start = islands.repartition("shard", "island").withColumn("migrants", F.array().cast(f"array<{best}>"))
    first = written(start.mapInArrow(epoch(0), schema), "islands")
    migrating = first.select("shard", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("packing").alias("migrant"))
    met = islands.join(first, ["shard", "island"]).join(migrating, ["shard", "island"])
    second = met.select("shard", "island", "lengths", F.array("packing", "migrant").alias("migrants")).mapInArrow(epoch(1), schema)
    winner = second.groupBy("shard").agg(F.min_by("packing", F.struct(F.array_max("packing"), "island")).alias("packing"))

    placed = lists.join(winner, "shard").select("shard", F.explode(F.arrays_zip("pieces", "packing")).alias("found"))
    placed = placed.select(
        *(F.col(f"found.pieces.{name}").alias(name) for name in names),
        (F.col("shard") * (1 << 32) + F.col("found.packing")).alias("sequence_id"),
        F.col("found.pieces.salt").alias("salt"),
    )
    before = "sum(length) over (partition by sequence_id order by salt rows between unbounded preceding and 1 preceding)"
    return placed.withColumn("offset", F.coalesce(F.expr(before), F.lit(0))).drop("salt")


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """Tokenise, cut and pack: rows of doc_id, piece, start, length,
    ids_crc32, sequence_id and offset."""
    return pack_pieces(written(cut_pieces(documents, capacity, vocabulary=vocabulary), "pieces"), capacity)
