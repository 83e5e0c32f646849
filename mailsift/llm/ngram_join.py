"""Documents linked by the Jaccard similarity of their word n-grams.

Every pair of documents with ``100 * intersection >= percent * union`` links;
the result is the connected components of these links.  No link between
different texts is lost, and none is assumed:

1. Each text becomes a set of hashed n-grams and, from it, signatures (see
   ``set_index``), of which linked sets share at least one.
2. Sets that share a signature are compared by short patterns, which rule out
   almost every pair that does not link and never one that does.  What
   remains connects sets to families.  Exact copies count once.
3. All sets of a family are compared exactly.  A large family is cut into
   blocks, and each task compares two of them, so memory stays bounded.

A–Z is lower-cased; words are runs of characters other than ASCII white
space.  A text with fewer words than n counts as one n-gram.  Null and empty
texts have no n-grams and link with nothing.  Rows without doc_id get their
number of n-grams but take no part otherwise.  Repeated rows are copies of
each other.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.llm.components import connected_components, written
from mailsift.llm.set_index import set_index
from mailsift.llm.words import mix, shingle_hashes, text_blocks, words_of

#: Signatures that one task sorts at a time.
RANGE_SIGNATURES = 2_000_000
#: More sets than this that share one signature are connected without looking
#: at their patterns; the exact comparison still decides about their links.
CROWD = 4096
#: Rows of sets and shared signatures that one task compares by pattern.
CELL_ROWS = 100_000
#: Bits of a pattern.
PATTERN_BITS = 512
#: Sets of a large family that are compared with as many others in one task.
BLOCK_SETS = 512
#: Bits of the filter that finds the texts of families; more documents than
#: this make it let through more than needed, never less.
FILTER_BITS = 1 << 23
_BITMAP = 1 << 15


def text_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the n-grams of each text."""
    for block in text_blocks(texts):
        words = words_of(block, lower=True)
        grams = shingle_hashes(words.hashes, size)
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - start >= size:
                yield np.unique(grams[start : end - size + 1])
            else:
                yield shingle_hashes(words.hashes[start:end], size)


def _set_key(elements: np.ndarray) -> int:
    """One number for a whole set; equal sets have equal numbers."""
    total = np.add.reduce(mix(elements ^ np.uint64(len(elements) + 1)), dtype=np.uint64)
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _pattern(elements: np.ndarray) -> bytes:
    """For each of ``PATTERN_BITS`` parts of the universe whether the set has
    an odd number of elements there.  An element that only one of two sets
    has changes one bit, so patterns differ in no more bits than sets do in
    elements."""
    counts = np.bincount((mix(elements) % np.uint64(PATTERN_BITS)).astype(np.int64), minlength=PATTERN_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _sketch(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: number of n-grams, key of the set, its signatures and
    its pattern; a task writes the last two of equal sets once."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, seen = set_index(percent), set()
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                named = part.column("doc_id").is_valid().to_pylist()
                counts, keys, found, patterns = [], [], [], []
                for elements, has_id in zip(text_sets(part.column("text"), size), named):
                    key = _set_key(elements) if len(elements) else None
                    new = has_id and key is not None and key not in seen
                    if new:
                        seen.add(key)
                    counts.append(len(elements))
                    keys.append(key)
                    found.append(index.signatures(elements).tobytes() if new else None)
                    patterns.append(_pattern(elements) if new else None)
                columns = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.int64())]
                columns += [pa.array(found, pa.binary()), pa.array(patterns, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "signatures", "pattern"])

    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(sketch, "doc_id bigint, n_shingles bigint, set_key bigint, signatures binary, pattern binary")


def _sharing(signatures: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in order, where each signature starts, and its number of keys."""
    order = np.lexsort((keys, signatures))
    signatures, keys = signatures[order], keys[order]
    next_signature = signatures[1:] != signatures[:-1]
    new = np.concatenate([[True], next_signature | (keys[1:] != keys[:-1])])
    first = np.flatnonzero(np.concatenate([[True], next_signature])[new])
    return signatures[new], keys[new], first, np.diff(np.append(first, new.sum()))


def _candidates(sketches: DataFrame) -> DataFrame:
    """Groups of sets that share a signature, as rows (group, a), and for
    crowded signatures pairs (null, a, b) that connect all their sets.

    A task that finds a crowded signature among its own sets passes on one of
    them and its pairs with the others, so no later task gets them all.
    """
    total = sketches.select(F.sum(F.octet_length("signatures")) / 8).first()[0] or 0
    ranges = int(total // RANGE_SIGNATURES) + 1

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[bytes, int]] = []
        size = 0
        for batch in batches:
            for row in zip(batch.column("signatures").to_pylist(), batch.column("set_key").to_pylist()):
                held.append(row)
                size += len(row[0]) // 8
                if size >= RANGE_SIGNATURES:
                    yield combine(held)
                    held, size = [], 0
        if held:
            yield combine(held)

    def combine(held: list[tuple[bytes, int]]) -> pa.RecordBatch:
        signatures = np.frombuffer(b"".join(found for found, _ in held), np.uint64)
        keys = np.repeat(np.array([key for _, key in held], np.int64), [len(found) // 8 for found, _ in held])
        signatures, keys, first, sizes = _sharing(signatures, keys)
        crowded = np.repeat(sizes > CROWD, sizes)
        pairs = np.stack([np.repeat(keys[first], sizes), keys], axis=1)[crowded]
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
        # A pair travels on as two sets that share a signature of their own.
        shared = mix(mix(pairs[:, 0].view(np.uint64)) ^ pairs[:, 1].view(np.uint64))
        stays = ~crowded
        stays[first] = True
        signatures = np.concatenate([signatures[stays], shared, shared])
        keys = np.concatenate([keys[stays], pairs[:, 0], pairs[:, 1]])
        whole = np.concatenate([crowded[stays], np.ones(2 * len(pairs), bool)])
        place = ((signatures >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        cuts = np.searchsorted(place[order], np.arange(ranges + 1))
        some = np.flatnonzero(np.diff(cuts))
        parts = [order[cuts[i] : cuts[i + 1]] for i in some]
        columns = [
            pa.array([signatures[part].tobytes() for part in parts], pa.binary()),
            pa.array([keys[part].tobytes() for part in parts], pa.binary()),
            pa.array([signatures[part[whole[part]]].tobytes() for part in parts], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *columns], ["range", "signatures", "keys", "crowded"])

    def group(table: pa.Table) -> pa.Table:
        signatures, keys, crowded = (
            np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
            for name, kind in (("signatures", np.uint64), ("keys", np.int64), ("crowded", np.uint64))
        )
        signatures, keys, first, sizes = _sharing(signatures, keys)
        whole = (sizes > CROWD) | np.isin(signatures[first], crowded)
        pairs = np.stack([np.repeat(keys[first], sizes), keys], axis=1)[np.repeat(whole, sizes)]
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
        # Signatures with the same sets make one group.
        names = mix(np.add.reduceat(mix(keys.view(np.uint64)), first)).view(np.int64)
        wanted = np.zeros(len(first), bool)
        wanted[np.unique(names, return_index=True)[1]] = True
        wanted &= ~whole & (sizes > 1)
        member, names = np.repeat(wanted, sizes), np.repeat(names[wanted], sizes[wanted])
        none = pa.nulls(len(pairs), pa.int64()), pa.nulls(len(names), pa.int64())
        columns = [(none[0], pa.array(names)), (pa.array(pairs[:, 0]), pa.array(keys[member])), (pa.array(pairs[:, 1]), none[1])]
        return pa.table([pa.chunked_array(column) for column in columns], ["group", "a", "b"])

    rows = sketches.where("signatures is not null").select("set_key", "signatures")
    spread_out = rows.mapInArrow(spread, "range int, signatures binary, keys binary, crowded binary")
    return spread_out.groupBy("range").applyInArrow(group, "group bigint, a bigint, b bigint")


def _likely_links(candidates: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect all sets which share a signature and, by
    their sizes and patterns, may link."""

    def compare(table: pa.Table) -> pa.Table:
        groups, keys, counts = (table.column(name).to_numpy() for name in ("group", "a", "n_shingles"))
        order = np.argsort(groups, kind="stable")
        groups, keys, counts = groups[order], keys[order], counts[order]
        patterns = np.frombuffer(b"".join(table.column("pattern").to_pylist()), np.uint64).reshape(len(keys), -1)[order]

        def may_link(one: np.ndarray | int, other: np.ndarray) -> np.ndarray:
            differ = np.bitwise_count(patterns[one] ^ patterns[other]).sum(axis=1, dtype=np.int64)
            differ = np.maximum(differ, np.abs(counts[one] - counts[other]))
            return (100 + percent) * differ <= (100 - percent) * (counts[one] + counts[other])

        first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        ends = np.append(first[1:], len(keys))
        leader = np.repeat(first, ends - first)
        near = may_link(leader, np.arange(len(keys)))
        done = np.logical_and.reduceat(near, first)
        own = np.flatnonzero(np.repeat(done, ends - first))
        found = [np.stack([keys[leader[own]], keys[own]], axis=1)]
        for start, end in zip(first[~done].tolist(), ends[~done].tolist()):
            unseen, edge = np.arange(start, end), []
            while len(unseen):
                if not edge:
                    edge, unseen = [int(unseen[0])], unseen[1:]
                node = edge.pop()
                near = may_link(node, unseen)
                reached, unseen = unseen[near], unseen[~near]
                edge += reached.tolist()
                found.append(np.stack([np.full(len(reached), keys[node]), keys[reached]], axis=1))
        pairs = np.concatenate(found)
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    members = candidates.where("group is not null").select("group", "a").distinct()
    cells = members.count() // CELL_ROWS + 1
    patterns = sketches.where("pattern is not null").select(F.col("set_key").alias("a"), "n_shingles", "pattern").dropDuplicates(["a"])
    placed = members.join(patterns, "a").withColumn("cell", F.pmod("group", F.lit(cells)))
    likely = placed.groupBy("cell").applyInArrow(compare, "a bigint, b bigint")
    return likely.unionByName(candidates.where("group is null").select("a", "b"))


def _blocks(families: DataFrame, named: DataFrame) -> DataFrame:
    """Where each set is compared: small families share cells, and a large
    one has a cell for every two of its blocks."""
    sizes = families.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = families.join(sizes, "root").withColumn("block", own)
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    placed = placed.join(named, F.col("node") == F.col("set_key"))
    placed = placed.select("doc_id", "copies", "set_key", "root", "blocks", "block", other.alias("other"))
    shared = placed.where("blocks = 1").count() // BLOCK_SETS + 1
    cell = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(shared))).otherwise(
        F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other"))
    )
    return placed.select("doc_id", "copies", "set_key", "root", "block", (F.col("block") == F.col("other")).alias("own"), cell.alias("cell"))


def _filter_of(named: DataFrame) -> bytes:
    """A bitmap of hashed doc_ids, of fixed size."""
    place = named.select((F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1).alias("place"))
    parts = place.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    bits = bytearray(FILTER_BITS // 8)
    for row in parts.collect():  # at most FILTER_BITS / _BITMAP rows
        bits[(row.part - 1) * _BITMAP // 8 : row.part * _BITMAP // 8] = row.bits
    return bytes(bits)


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of these sets link, as a matrix."""
    sizes = np.array([len(x) for x in sets])
    elements, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column, minlength=len(elements)) > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    width = max(64, (1 << 22) // len(sets))
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    return (100 + percent) * common.astype(np.int64) >= percent * (sizes[:, None] + sizes)


def _first_reached(links: np.ndarray) -> np.ndarray:
    """For each row of the matrix the first one of its component."""
    first = np.full(len(links), -1)
    for i in range(len(links)):
        if first[i] < 0:
            reached = np.zeros(len(links), bool)
            edge = np.array([i])
            reached[i] = True
            while len(edge):
                edge = np.flatnonzero(links[edge].any(axis=0) & ~reached)
                reached[edge] = True
            first[reached] = i
    return first


def _links(documents: DataFrame, cells: DataFrame, bits: bytes, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of set keys that connect the sets linked within each cell,
    with the number of documents that link with b there."""
    shared = documents.sparkSession.sparkContext.broadcast(np.frombuffer(bits, np.uint8))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            wanted = shared.value[place >> 3] >> (place & 7).astype(np.uint8) & 1
            batch = batch.filter(pa.array(wanted.astype(bool)))
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                found = list(text_sets(part.column("text"), size))
                keys = pa.array([_set_key(elements) for elements in found], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), keys, pa.array([x.tobytes() for x in found], pa.binary())], ["doc_id", "set_key", "elements"]
                )

    def compare(table: pa.Table) -> pa.Table:
        families: dict[int, dict[int, tuple[bytes, int, int, bool]]] = {}
        columns = (table.column(name).to_pylist() for name in ("root", "set_key", "elements", "copies", "block", "own"))
        for root, key, *row in zip(*columns):
            families.setdefault(root, {})[key] = row
        found = []
        for family in families.values():
            keys = np.array(sorted(family), np.int64)
            elements, copies, block, own = zip(*(family[key] for key in keys.tolist()))
            links = _linked([np.frombuffer(x, np.uint64) for x in elements], percent)
            first = keys[_first_reached(links)]
            np.fill_diagonal(links, False)
            if not own[0]:  # two blocks meet; pairs within one are counted in its own cell
                links &= np.not_equal.outer(block, block)
            found.append(np.stack([first, keys, links @ np.array(copies)], axis=1)[(first != keys) | links.any(axis=1)])
        rows = np.concatenate(found)
        return pa.table({"a": rows[:, 0], "b": rows[:, 1], "links": rows[:, 2]})

    rows = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint"), "text", F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(FILTER_BITS)).alias("place")
    )
    found = rows.mapInArrow(sets, "doc_id bigint, set_key bigint, elements binary")
    # The key also tells apart different texts that carry the same doc_id.
    placed = found.join(cells, ["doc_id", "set_key"]).drop("doc_id")
    return placed.groupBy("cell").applyInArrow(compare, "a bigint, b bigint, links bigint")


def near_duplicate_classes(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Rows of doc_id, n_shingles, component_id (the smallest doc_id that
    links lead to) and n_links (rows with doc_id that it links with, exact
    copies included); one row for each row of ``documents``."""
    sketches = written(_sketch(documents, size, percent), "sketches")
    candidates = written(_candidates(sketches), "candidates")
    families = written(connected_components(_likely_links(candidates, sketches, percent)), "families")
    named = sketches.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.count("doc_id").alias("copies"))
    named = named.where("doc_id is not null")
    wanted = written(named.join(families, F.col("node") == F.col("set_key"), "left_semi"), "family-texts")
    links = written(_links(documents, _blocks(families, wanted), _filter_of(wanted), size, percent), "links")
    classes = connected_components(links)

    joined = wanted.join(classes, F.col("set_key") == F.col("node"))
    smallest = joined.groupBy("root").agg(F.min("doc_id").alias("smallest"))
    others = links.groupBy(F.col("b").alias("set_key")).agg(F.sum("links").alias("others"))
    linked = joined.join(smallest, "root").join(others, "set_key", "left").select("set_key", "smallest", "others")
    same = named.join(linked, "set_key", "left").select(
        "set_key",
        F.coalesce("smallest", "doc_id").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
    )
    found = sketches.drop("signatures", "pattern").join(same, "set_key", "left")
    component, n_links = (
        F.when(F.col("doc_id").isNotNull(), F.coalesce(*columns)) for columns in (("component_id", "doc_id"), ("n_links", F.lit(0)))
    )
    return found.select("doc_id", "n_shingles", component.alias("component_id"), n_links.alias("n_links"), "set_key")


def keep_one_of_each_class(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows, with all their columns, without near copies: of each class
    the row with the smallest doc_id stays.  Rows without words or without
    doc_id all stay."""
    classes = written(near_duplicate_classes(documents, size, percent), "classes").where("doc_id is not null")
    # Longer than the name of any column of the documents, so different from all.
    number, key = ("_".join([word, *documents.columns]) for word in ("id", "key"))
    rows = classes.groupBy(F.col("doc_id").alias(number)).agg(
        F.count("*").alias("rows"), F.max(F.col("component_id") != F.col("doc_id")).alias("copy")
    )
    rows = written(rows.where("rows > 1 or copy"), "copies")
    same_id = F.col("doc_id").cast("bigint") == F.col(number)
    single = documents.join(rows, same_id, "left_anti")

    # Where several rows share a doc_id, their texts tell them apart.
    def add_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_sets(batch.column(text), size)
            keys = pa.array([_set_key(elements) if len(elements) else None for elements in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, keys], [*batch.schema.names, key])

    text = documents.columns.index("text")
    schema = T.StructType([*documents.schema.fields, T.StructField(key, T.LongType())])
    several = documents.join(rows.where("rows > 1"), same_id, "left_semi").mapInArrow(add_key, schema)
    kept = classes.where("component_id = doc_id").select(F.col("doc_id").alias(number), F.col("set_key").alias(f"{key}_kept")).distinct()
    chosen = several.join(kept, same_id & (F.col(key) == F.col(f"{key}_kept")), "left_semi").dropDuplicates(["doc_id", key])
    return single.unionByName(chosen.unionByName(several.where(F.col(key).isNull())).drop(key))
