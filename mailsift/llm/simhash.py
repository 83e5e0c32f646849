"""Near copies by SimHash: documents whose 64-bit fingerprints differ in few
bits, joined directly or through others.

Fingerprints are cut into two halves.  If two differ in at most three bits,
then one half differs in at most one.  So each half is indexed under all its
variants with one bit left out: near fingerprints share such a variant, meet
in an equality join, and are verified bit by bit.  A variant that very many
fingerprints share is split by the same rule: the other half is cut in two,
and one of its parts again differs in at most one bit.  Whatever still shares
a key then agrees in 46 of 64 bits, which bounds the size of every group.

Fingerprints of all word shingles of a text, repeats included, count towards
each bit.  A–Z is lower-cased; words are runs of characters other than ASCII
white space; a text with fewer words than a shingle is one shingle.  Null and
empty texts and those without words have fingerprint zero and link like any
other.  Rows without doc_id get their fingerprint but take no part otherwise.
Repeated rows are copies of each other.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from mailsift.llm.components import connected_components, written
from mailsift.llm.words import LOWER

SEED = 42
#: Most differing bits of linked fingerprints; two halves allow at most three.
DISTANCE = 3
#: Half values shared by more fingerprints than this are split further.
CROWD = 4096
#: Shingles of a long text that are hashed at a time; their votes fit 16 bits.
PIECE = 1 << 14


def fingerprint(text: str | None, size: int = 3) -> int:
    """The fingerprint of a text as a signed 64-bit number: a bit is set if
    more than half of all shingle hashes have it."""
    words = (text or "").encode().translate(LOWER.tobytes()).split()
    if not words:
        return 0
    size = min(size, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    votes, total = np.zeros(64, np.int64), len(words) - size + 1
    while part := b"".join(map(xxh64_digest, islice(shingles, PIECE), repeat(SEED))):
        votes += np.unpackbits(np.frombuffer(part, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), signed=True)


def fingerprints(documents: DataFrame, size: int = 3) -> DataFrame:
    """(doc_id, bits) for every row of ``documents``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), size) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "bits"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(compute, "doc_id bigint, bits bigint")


def _half(half: str) -> str:
    return f"(shiftrightunsigned(bits, 32 * {half}) & 4294967295L)"


def _variants(numbers: DataFrame, crowd: int) -> DataFrame:
    """(key, bits): each number under every key it shares with near ones."""
    # The key names the half, the bit left out, and the half without it.
    key = "(shiftleft(cast(half * 32 + bit as bigint), 32) | value & ~shiftleft(1L, bit))"
    halves = numbers.selectExpr("bits", "explode(array(0, 1)) half").selectExpr("bits", "half", f"{_half('half')} value")
    every_bit = "explode(sequence(0, 31)) bit"
    crowded = halves.groupBy("half", "value").count().where(F.col("count") > crowd)
    crowded = written(crowded.selectExpr("half", "value", every_bit).selectExpr(f"{key} key").distinct(), "crowded-variants")
    rows = halves.selectExpr("bits", "half", "value", every_bit).selectExpr("bits", f"{key} key", f"{_half('1 - half')} other")
    rows = rows.join(crowded.withColumn("crowded", F.lit(True)), "key", "left")
    usual = rows.where("crowded is null").select("key", "bits")
    if crowded.isEmpty():
        return usual
    # The other half again: two parts of 16 bits, each without one bit.
    part = "(shiftrightunsigned(other, 16 * (place div 16)) & 65535L) & ~shiftleft(1L, place % 16)"
    split = rows.where("crowded").selectExpr("bits", "key", "other", "explode(sequence(0, 31)) place")
    return usual.unionByName(split.selectExpr(f"xxhash64(key, place, {part}) key", "bits"))


def _connect(bits: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Pairs of linked numbers that connect all linked ones.  Numbers once
    reached are not compared again, so a dense group is done in few steps."""
    left = bits
    while len(left) > 1:
        edge, left = [left[0]], left[1:]
        while edge and len(left):
            number = edge.pop()
            near = np.bitwise_count(left ^ number) <= distance
            if near.any():
                for other in left[near]:
                    yield int(number), int(other)
                edge.extend(left[near])
                left = left[~near]


def _links(variants: DataFrame, distance: int) -> DataFrame:
    """(a, b): links that connect all numbers which are near under some key."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            bits = np.concatenate([bits, batch.column(1).to_numpy().view(np.uint64)])
            # The last key may go on in the next batch.
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield pairs(keys[:whole], bits[:whole])
            keys, bits = keys[whole:], bits[whole:]
        yield pairs(keys, bits)

    def pairs(keys: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
        sizes = np.diff(np.append(starts, len(keys)))
        found = {pair for i in np.flatnonzero(sizes > 1) for pair in _connect(bits[starts[i] : starts[i] + sizes[i]], distance)}
        ends = np.array(list(found), np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return variants.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a bigint, b bigint")


def simhash_classes(documents: DataFrame, size: int = 3, distance: int = DISTANCE, crowd: int = CROWD) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents``:
    the fingerprint as 16 hex digits and the smallest doc_id that links lead
    to, the own one included."""
    if not 0 <= distance <= DISTANCE:
        raise ValueError(f"two halves find at most {DISTANCE} differing bits")
    found = written(fingerprints(documents, size), "fingerprints")
    numbers = written(found.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    classes = connected_components(_links(_variants(numbers.select("bits"), crowd), distance))
    joined = numbers.join(classes, F.col("bits") == F.col("node"), "left").select("bits", "smallest", F.coalesce("root", "bits").alias("root"))
    joined = written(joined, "fingerprint-classes")
    least = joined.groupBy("root").agg(F.min("smallest").alias("component_id"))
    component = joined.join(least, "root").select("bits", "component_id")
    text = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return found.join(component, "bits", "left").select("doc_id", text, F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
