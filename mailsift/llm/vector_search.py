"""Approximate nearest neighbours with learned partitions.

The neighbour graph of a sample is split into balanced parts that cut few of
its edges.  A small classifier then learns to tell the part of a vector.
Every vector is filed under its most probable part; a query visits several of
its most probable parts, and the vectors there are ranked exactly by cosine.
Parts of large tables are split once more in the same way.

How many parts a query visits is measured: as many as held-out vectors of the
sample need to find ``WANTED_SHARE`` of their nearest neighbours.  Where
vectors form groups, these are few; where they don't, no search by parts could
do with few.

The samples (their size is a parameter) serve only to fit the parts; all
vectors are filed and searched.  Each part is cut into blocks by its own number
of vectors and queries, so the memory of a task is bounded whatever the size of
a part.

Vectors that are null, zero, of another length than most, or that hold a null
or a number that isn't finite take no part, nor do rows without vec_id.
Repeated rows count once.  Equal scores are ordered by vec_id.  Of equal
vectors only as many as can appear in a result are searched: those with the
smallest vec_ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.components import written

#: Vectors that the parts of one level are fitted on; an eighth as many more
#: are held out to measure how many parts to visit.
SAMPLE = 4096
NEIGHBOURS = 10
#: Vectors of the sample that a part has at least; they limit how many parts
#: can be told apart.
SMALLEST_PART = 64
#: Share of the nearest neighbours that the visited parts of a level hold.
WANTED_SHARE = 0.97
#: Average number of vectors in a part above which all parts are split again.
PART_VECTORS = 20_000
#: Above any number of parts of one level.
_LEVEL = 1 << 16
HIDDEN = 64
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 2_000


@dataclass
class Router:
    """A softmax classifier with one hidden layer, and how many of its most
    probable parts a query visits."""

    inner: np.ndarray
    outer: np.ndarray
    visited: int = 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Log-odds of each part for each unit vector."""
        return _with_one(np.tanh(_with_one(vectors) @ self.inner)) @ self.outer

    def parts(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable parts of each unit vector, best first."""
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")[:, :count]


def _with_one(values: np.ndarray) -> np.ndarray:
    return np.column_stack([values, np.ones(len(values))])


def neighbour_graph(vectors: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Symmetric 0/1 matrix that joins each unit vector with its nearest."""
    near = vectors @ vectors.T
    np.fill_diagonal(near, -np.inf)
    count = min(neighbours, len(vectors) - 1)
    graph = np.zeros(near.shape, np.float32)
    if count:
        np.put_along_axis(graph, np.argpartition(-near, count - 1, axis=1)[:, :count], 1, axis=1)
    return np.maximum(graph, graph.T)


def balanced_parts(graph: np.ndarray, levels: int) -> np.ndarray:
    """Part of each node: ``levels`` times, every part is halved along the
    smoothest function on its graph, which cuts few edges."""
    part = np.zeros(len(graph), np.int64)
    random = np.random.default_rng(3)
    for _ in range(levels):
        for number in range(part.max(), -1, -1):  # new numbers are never below the old ones
            own = np.flatnonzero(part == number)
            inner = graph[np.ix_(own, own)]
            root = np.sqrt(inner.sum(axis=1) + 1)
            wave = random.standard_normal(len(own)).astype(np.float32)
            for _ in range(60):
                wave -= root * (root @ wave) / (root @ root)
                wave = (inner @ (wave / root) + wave / root) / root + wave
                wave /= np.linalg.norm(wave) + 1e-30
            order = np.argsort(wave / root, kind="stable")
            part[own[order]] = 2 * number + (np.arange(len(own)) >= len(own) // 2)
    return part


def fit_router(vectors: np.ndarray, parts: np.ndarray, hidden: int = HIDDEN, steps: int = 400) -> Router:
    """Fit the classifier by gradient steps with adaptive rates."""
    random = np.random.default_rng(5)
    count = int(parts.max()) + 1
    weights = [random.standard_normal((vectors.shape[1] + 1, hidden)), random.standard_normal((hidden + 1, count)) / hidden]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    inputs = _with_one(vectors)
    for step in range(1, steps + 1):
        own = random.integers(0, len(vectors), min(len(vectors), 1024))
        middle = np.tanh(inputs[own] @ weights[0])
        odds = _with_one(middle) @ weights[1]
        share = np.exp(odds - odds.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        share[np.arange(len(own)), parts[own]] -= 1
        back = (share @ weights[1][:-1].T) * (1 - middle**2)
        for i, slope in enumerate((inputs[own].T @ back / len(own), _with_one(middle).T @ share / len(own))):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            weights[i] -= 0.02 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    return Router(*weights)


def learn_parts(vectors: np.ndarray, nearest: int) -> Router | None:
    """Split unit vectors into parts, as many as they can tell apart; None for
    too few vectors.  Every ninth one is held out to measure the visits."""
    held_out = np.arange(len(vectors)) % 9 == 0
    known, asked = vectors[~held_out], vectors[held_out]
    levels = 0
    while len(known) >> levels + 1 >= SMALLEST_PART:
        levels += 1
    if not levels:
        return None
    router = fit_router(known, balanced_parts(neighbour_graph(known), levels))
    near = np.argpartition(-(asked @ known.T), nearest - 1, axis=1)[:, :nearest]
    home = router.parts(known, 1)[:, 0]
    visits = np.argsort(router.parts(asked, 1 << levels), axis=1)
    needed = np.take_along_axis(visits, home[near], axis=1) + 1
    router.visited = int(np.quantile(needed, WANTED_SHARE, method="higher"))
    return router


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def valid_vectors(table: DataFrame) -> DataFrame:
    """Rows of vec_id and embedding that take part."""
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = table.select(F.col("vec_id").cast("bigint"), "embedding")
    rows = rows.where(sound & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (sizes.n if sizes else 0))


def _split_parts(filed: DataFrame, sample: int, share: float, nearest: int) -> dict[int, Router]:
    """A router for every part, fitted on ``sample`` of its vectors.  The
    driver gets one small row for each part of the first level."""

    def fit(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("order", "ascending"), ("vec_id", "ascending")]).slice(0, sample).combine_chunks()
        router = learn_parts(_units(_matrix(rows.column("embedding").combine_chunks())), nearest)
        found = [] if router is None else [(table.column("part")[0].as_py(), router.inner.ravel(), router.outer.ravel(), router.visited)]
        columns = list(zip(*found)) or [()] * 4
        kinds = (pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.int32())
        return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds)], ["part", "inner", "outer", "visited"])

    chosen = filed.select((F.col("parts")[0] / _LEVEL).cast("bigint").alias("part"), "vec_id", "embedding", F.xxhash64("vec_id", F.lit("part")).alias("order"))
    chosen = chosen.where(F.pmod("order", F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    fitted = chosen.groupBy("part").applyInArrow(fit, "part bigint, inner array<double>, outer array<double>, visited int")
    return {
        row.part: Router(np.reshape(row.inner, (-1, HIDDEN)), np.reshape(row.outer, (HIDDEN + 1, -1)), row.visited) for row in fitted.collect()
    }


def _blocks(filed: DataFrame, size: int) -> DataFrame:
    """Per part the number of blocks of about ``size`` rows."""
    return filed.groupBy("part").agg((F.floor(F.count("*") / size) + 1).alias("blocks"))


def _in_cells(filed: DataFrame, sizes: DataFrame, own: str, other: str) -> DataFrame:
    """Each row in one block of its own kind, with every block of the other."""
    placed = filed.join(sizes, "part").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")))
    return placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}s") - 1))).drop("blocks", "query_blocks")


def search(
    table: DataFrame, queries: Column, nearest: int = 5, sample: int = SAMPLE, part_vectors: int = PART_VECTORS
) -> DataFrame:
    """The ``nearest`` other rows of each row for which ``queries`` holds, by
    cosine: query_id, rank (from 1), vec_id and score."""
    schema = "query_id bigint, vec_id bigint, score double"
    vectors = valid_vectors(table)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    vectors_once = vectors.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= nearest + 1).drop("copy")
    sample += sample // 8
    learnt = np.array([row.embedding for row in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()], float)
    router = learn_parts(_units(learnt), nearest) if len(learnt) else None

    def file_under(inner: dict[int, Router], held: dict[int, int] | None = None):
        """Adds the part of each vector.  With the number of vectors ``held``
        by each part: all parts that a query visits, so many that they hold
        enough vectors for a whole result."""
        visits = held is not None

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                units = _units(_matrix(batch.column("embedding")))
                outer = np.zeros((len(units), 1), np.int64)
                if router is not None:
                    outer = router.parts(units, router.visited if visits else 1)
                rows, parts = [], []
                for part in np.unique(outer).tolist():
                    own, split = np.flatnonzero((outer == part).any(axis=1)), inner.get(part)
                    found = np.zeros((len(own), 1), np.int64) if split is None else split.parts(units[own], split.visited if visits else 1)
                    rows.append(np.repeat(own, found.shape[1]))
                    parts.append((part * _LEVEL + found).ravel())
                rows, parts = np.concatenate(rows), np.concatenate(parts)
                if visits:
                    found = np.bincount(rows, [held.get(part, 0) for part in parts.tolist()], len(units))
                    few = np.flatnonzero(found <= nearest)
                    enough = found[rows] > nearest
                    rows = np.concatenate([rows[enough], np.repeat(few, len(held))])
                    parts = np.concatenate([parts[enough], np.tile(np.array(list(held), np.int64), len(few))])
                offsets = np.searchsorted(np.sort(rows), np.arange(len(units) + 1))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(parts[np.argsort(rows, kind="stable")], pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "embedding", "parts"])

        return place

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if left.num_rows and right.num_rows:
            ids, query_ids = right.column("vec_id").to_numpy(), left.column("vec_id").to_numpy()
            own = _matrix(right.column("embedding").combine_chunks())
            asked = _matrix(left.column("embedding").combine_chunks())
            own_units, asked_units = _units(own), _units(asked)
            own_norms, asked_norms = (np.sqrt((x * x).sum(axis=1)) for x in (own, asked))
            for first in range(0, len(asked), 200):
                near = asked_units[first : first + 200] @ own_units.T
                near[query_ids[first : first + 200, None] == ids] = -np.inf
                last = np.partition(near, -min(nearest, len(ids)), axis=1)[:, -min(nearest, len(ids))]
                for i, row in enumerate(near, first):
                    # Whatever could tie with the last place is scored exactly.
                    close = np.flatnonzero((row >= last[i - first] - 1e-9) & (row > -np.inf))
                    scores = (own[close] * asked[i]).sum(axis=1) / (own_norms[close] * asked_norms[i])
                    best = np.lexsort((ids[close], -scores))[:nearest]
                    found += zip([query_ids[i]] * len(best), ids[close][best], scores[best])
        columns = list(zip(*found)) or [(), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    schema_filed = f"vec_id bigint, embedding {vectors.schema['embedding'].dataType.simpleString()}, parts array<bigint>"
    candidates = written(vectors_once.distinct().mapInArrow(file_under({}), schema_filed), "filed")
    inner: dict[int, Router] = {}
    count, parts = candidates.count(), 1 if router is None else router.outer.shape[1]
    if count > part_vectors * parts:
        # Twice the sample on average, so that smaller parts get theirs too.
        inner = _split_parts(candidates, sample, min(1.0, 2 * sample * parts / count), nearest)
        candidates = written(candidates.drop("parts").mapInArrow(file_under(inner), schema_filed), "filed")
    candidates = candidates.select("vec_id", "embedding", F.explode("parts").alias("part"))
    held = {row.part: row["count"] for row in candidates.groupBy("part").count().collect()}  # a few thousand parts at most
    asked = written(vectors.where(queries).distinct().mapInArrow(file_under(inner, held), schema_filed), "asked")
    asked = asked.select("vec_id", "embedding", F.explode("parts").alias("part"))
    sizes = _blocks(candidates, BLOCK_VECTORS).join(_blocks(asked, BLOCK_QUERIES).withColumnRenamed("blocks", "query_blocks"), "part")
    candidates = _in_cells(candidates, sizes, "block", "query_block")
    asked = _in_cells(asked, sizes, "query_block", "block")
    cell = ["part", "block", "query_block"]
    found = asked.groupBy(*cell).cogroup(candidates.groupBy(*cell)).applyInArrow(compare, schema)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranks = found.distinct().withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= nearest)
    return ranks.select("query_id", "rank", "vec_id", "score")
