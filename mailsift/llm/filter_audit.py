"""What each of several text filters removes, alone and in every order.

Filters that remove the same documents are redundant, and which of them gets
the blame depends on their order.  The audit counts, for every order and step,
what the filter there removes, what it would have removed had earlier ones not
done so, and which good or toxic documents it costs; its Shapley count shares
removals fairly between filters over all orders.

A text goes once through a table-driven transducer over its UTF-8 bytes.  The
state after a byte is the class of that byte, so one table lookup for each pair
of neighbouring bytes says whether a word begins or ends, and whether a code
point, capital or symbol is counted; numpy does so for many texts at a time.
Word spans go into a hash table that compares the bytes themselves before it
calls two words equal.  Identical texts are found by their SHA-256 digest.

Null texts count as empty, a null ``lang`` as an empty one.  Rows without
doc_id are never copies.  Rows with the same doc_id are not smaller than each
other, so they are not copies of each other either.  Documents without labels
are neither good nor toxic; repeated labels count once.  No documents give no
rows.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.components import written
from mailsift.llm.words import TextBlock, mix, span_hasher, text_blocks

#: A document fails a filter if the condition on its measures holds.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "n_symbols > 0",
    "E": "is_copy",
}
SYMBOLS = b"#$%&*|"

# Classes of bytes, and the state that each leaves the transducer in.
GAP, LETTER, CONTINUATION, CAPITAL, SYMBOL = range(5)
# What the transducer puts out.
BEGIN, END, CHAR, UPPER, MARK = 1, 2, 4, 8, 16


def _classes() -> np.ndarray:
    classes = np.full(256, LETTER, np.uint8)
    classes[[0x20, 9, 10, 11, 12, 13]] = GAP
    classes[0x80:0xC0] = CONTINUATION
    classes[65:91] = CAPITAL
    classes[list(SYMBOLS)] = SYMBOL
    return classes


def _outputs() -> np.ndarray:
    """Output for every state and class of the next byte."""
    table = np.zeros((5, 5), np.uint8)
    table[GAP, 1:] |= BEGIN
    table[1:, GAP] |= END
    table[:, [GAP, LETTER, CAPITAL, SYMBOL]] |= CHAR
    table[:, CAPITAL] |= UPPER
    table[:, SYMBOL] |= MARK
    return table.reshape(-1)


_CLASS, _OUTPUT = _classes(), _outputs()


def _counts(bounds: np.ndarray, output: np.ndarray, kind: int) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(output & kind), bounds))


class _Spans:
    """Byte spans of a block that can be compared by content."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.lengths = data, starts, ends - starts
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        # The eight bytes from every position on, as one number.
        self.eights = np.ndarray((len(data) + 1,), np.uint64, padded.data, strides=(1,))

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether span a[i] holds the same bytes as span b[i]."""
        same = self.lengths[a] == self.lengths[b]
        open_, done = np.flatnonzero(same), 0
        while len(open_) and done < 64:
            rest = np.minimum(self.lengths[a[open_]] - done, 8).astype(np.uint64)
            differ = self.eights[self.starts[a[open_]] + done] ^ self.eights[self.starts[b[open_]] + done]
            unequal = differ << (np.uint64(64) - rest * np.uint64(8)) != 0
            same[open_[unequal]] = False
            open_, done = open_[~unequal & (rest == 8)], done + 8
            open_ = open_[self.lengths[a[open_]] > done]
        for i in open_:
            size, x, y = self.lengths[a[i]], self.starts[a[i]], self.starts[b[i]]
            same[i] = np.array_equal(self.data[x : x + size], self.data[y : y + size])
        return same


def _first_of_each(spans: _Spans, hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether a word is the one kept of all equal words of its text: all
    words enter a hash table at once, and those that meet another word in
    their place try the next one."""
    places = np.uint64(1 << int(2 * len(owner)).bit_length())
    table = np.full(int(places), -1, np.int64)
    place = mix(hashes ^ mix(owner.astype(np.uint64))) & (places - np.uint64(1))
    kept = np.zeros(len(owner), bool)
    waiting = np.arange(len(owner))
    while len(waiting):
        free = waiting[table[place[waiting]] < 0]
        table[place[free]] = free
        holder = table[place[waiting]]
        kept[waiting[holder == waiting]] = True
        found = (owner[holder] == owner[waiting]) & spans.equal(holder, waiting)
        waiting = waiting[~found]
        place[waiting] = (place[waiting] + np.uint64(1)) & (places - np.uint64(1))
    return kept


def block_measures(block: TextBlock) -> dict[str, np.ndarray]:
    """Words, distinct words, code points, capitals and symbols of each text."""
    data, bounds = block.data, block.offsets
    # A gap goes before every text and ends the last word of the one before.
    stream = np.full(len(data) + len(block) + 1, GAP, np.uint8)
    row = np.repeat(np.arange(len(block)), np.diff(bounds))
    stream[np.arange(len(data)) + row + 1] = _CLASS[data]
    output = _OUTPUT[stream[:-1] * np.uint8(5) + stream[1:]]
    edges = bounds + np.arange(len(block) + 1)
    begins, ends = np.flatnonzero(output & BEGIN), np.flatnonzero(output & END)
    owner = np.searchsorted(edges, begins, side="right") - 1
    starts, stops = begins - owner, ends - owner
    spans = _Spans(data, starts, stops)
    kept = _first_of_each(spans, span_hasher(data)(starts, stops), owner)
    return {
        "n_words": np.bincount(owner, minlength=len(block)),
        "n_distinct": np.bincount(owner[kept], minlength=len(block)),
        "n_chars": _counts(edges, output, CHAR) - 1,  # without the gap after it
        "n_capitals": _counts(edges, output, UPPER),
        "n_symbols": _counts(edges, output, MARK),
    }


_MEASURES = ("n_words", "n_distinct", "n_chars", "n_capitals", "n_symbols")


def text_measures(documents: DataFrame) -> DataFrame:
    """(doc_id, part, the measures, digest) for every row of ``documents``;
    ``part`` is its language."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                found = block_measures(block)
                raw, cuts = memoryview(block.data), block.offsets.tolist()
                digests = [hashlib.sha256(raw[a:b]).digest() for a, b in zip(cuts, cuts[1:])]
                own = batch.slice(block.first_row, len(block))
                columns = [own.column(0), own.column(1), *(pa.array(found[name], pa.int64()) for name in _MEASURES), pa.array(digests, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", *_MEASURES, "digest"])

    rows = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    return rows.mapInArrow(measure, f"doc_id bigint, part string, {', '.join(f'{name} bigint' for name in _MEASURES)}, digest binary")


def failures(documents: DataFrame) -> DataFrame:
    """(doc_id, part, failed): the letters of all filters a document fails."""
    measured = written(text_measures(documents), "text-measures")
    first = measured.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    # Joined by document, since very many can share a digest.
    first = first.withColumn("first", F.lit(True))
    known = measured.join(first, ["doc_id", "digest"], "left").withColumn("is_copy", F.expr("doc_id is not null and first is null"))
    letters = F.concat(*(F.when(F.expr(condition), F.lit(name)).otherwise(F.lit("")) for name, condition in FILTERS.items()))
    return known.select("doc_id", "part", letters.alias("failed"))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for every part, order of the filters and step: documents kept
    after the step, removed by it, redundant (fail its filter, but were removed
    before), failing its filter only, good and toxic ones lost, and what its
    filter removes summed over all orders (``shapley``)."""
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    groups = failures(documents).join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    orders = F.lit(["".join(order) for order in permutations(FILTERS)])
    steps = groups.withColumn("filter_order", F.explode(orders)).select(
        "*", F.posexplode(F.split("filter_order", "")).alias("before", "filter")
    )
    fails = F.contains("failed", "filter")
    # Whether none of the earlier filters removed the documents.
    there = F.expr("translate(failed, left(filter_order, before), '') = failed")
    share = F.lit(factorial(len(FILTERS))) / F.char_length("failed")

    def total(condition, value="docs"):
        return F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(0)).cast("bigint")

    return steps.groupBy("part", "filter_order", (F.col("before") + 1).alias("step")).agg(
        total(there & ~fails).alias("kept"),
        total(there & fails).alias("removed"),
        total(~there & fails).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(there & fails, "good").alias("good_lost"),
        total(there & fails, "toxic").alias("toxic_lost"),
        total(fails, (F.col("docs") * share).cast("bigint")).alias("shapley"),
    )
