"""Groups spelling variants: every word learns which more frequent word it is
one edit away from.

A word is a maximal run of Latin letters (A-Z, a-z and U+00C0 to U+00FF), with
only A-Z lower-cased.  Two words are near if they differ by exactly one
inserted, deleted or replaced code point.

Near words are found through chunks.  As one of the two, a word gives two
disjoint chunks, its halves; as the other, it gives the grams that a chunk of
a word one code point shorter, as long or one longer can equal, each at its
position.  One edit leaves one half untouched, at the same place or shifted by
one, so every near pair meets in an equality join and is then verified.  A
chunk that very many words contain is split further: there the rests of the
two words must also agree after at most one deletion.  So no group of words is
compared with itself as a whole, and no pair is lost.

Null and empty texts have no words; repeated rows count again; a table without
words gives no rows.  Columns other than ``text`` are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.components import written
from mailsift.llm.words import LOWER

LETTERS = "A-Za-zÀ-ÿ"
#: Different words that a task counts before it passes the counts on.
HELD_WORDS = 200_000
#: A chunk contained in more words than this is split further.
CROWD = 256
#: Code points of a long text that are searched for words at a time.
PIECE = 1 << 20

_WORD = re.compile(f"[{LETTERS}]+")
_GAP = re.compile(f"[^{LETTERS}]")


def words_of_text(text: str) -> Iterator[list[str]]:
    """The words of a text, in order, in lists of bounded size."""
    text = text.encode().translate(LOWER.tobytes()).decode()
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + PIECE)
        end = gap.start() if gap else len(text)
        yield _WORD.findall(text, start, end)
        start = end


def count_words(documents: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n): words of at least ``least_length`` code points that occur at
    least ``least_count`` times in all texts together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def held() -> pa.RecordBatch:
            kept = {word: n for word, n in counts.items() if len(word) >= least_length}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for words in words_of_text(text.as_py() or ""):
                    counts.update(words)
                    if len(counts) >= HELD_WORDS:
                        yield held()
        yield held()

    partial = documents.select("text").mapInArrow(count, "word string, n bigint")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _placed(length: Column, side: str, gram: Column, rest: Column) -> Column:
    """A chunk, or a gram that may equal it: ``length`` is that of the word
    the chunk comes from, ``rest`` what the own word holds besides."""
    return F.struct(length.alias("length"), F.lit(side).alias("side"), gram.alias("gram"), rest.alias("rest"))


def _halves(word: str, of_length: Column) -> list[Column]:
    """The parts of ``word`` that can equal the first and second half of a
    word of another length, if one edit separates them."""
    word, half = F.col(word), F.floor(of_length / 2).cast("int")
    own, last = F.char_length(word), (of_length - half).cast("int")
    return [
        _placed(of_length, "first", F.left(word, half), F.substring(word, half + 1, own)),
        _placed(of_length, "second", F.right(word, last), F.left(word, own - last)),
    ]


def _one_deleted(text: Column) -> Column:
    """The text and every form of it without one code point."""
    without = F.transform(
        F.sequence(F.lit(1), F.char_length(text)), lambda i: F.concat(F.left(text, i - 1), F.substring(text, i + 1, F.char_length(text)))
    )
    return F.when(text == "", F.array(text)).otherwise(F.array_distinct(F.concat(F.array(text), without)))


def near_words(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(word, near, near_n): every ordered pair of near words of (word, n)."""
    length = F.char_length("word")
    chunks = words.select("word", F.inline(F.array(*_halves("word", length))))
    grams = words.select(
        F.col("word").alias("near"), F.col("n").alias("near_n"),
        F.inline(F.array(*(part for shift in (-1, 0, 1) for part in _halves("word", length + shift)))),
    )
    place = ["length", "side", "gram"]
    crowded = written(grams.groupBy(*place).agg(F.count("*").alias("size")).where(F.col("size") > crowd).drop("size"), "crowded-chunks")
    crowded = crowded.withColumn("crowded", F.lit(True))

    def split(rows: DataFrame) -> DataFrame:
        parts = F.when(F.col("crowded"), _one_deleted(F.col("rest"))).otherwise(F.array(F.lit("")))
        return rows.join(crowded, place, "left").withColumn("part", F.explode(parts)).drop("rest", "crowded")

    met = split(chunks).join(split(grams), [*place, "part"]).where(F.levenshtein("word", "near", 1) == 1)
    return met.select("word", "near", "near_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form), following forms to the last one.  Each
    round doubles the number of forms followed."""
    roots = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        roots = step.drop("next")
        if step.where("next is not null").isEmpty():
            return roots


def spelling_forms(
    documents: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2, crowd: int = CROWD
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent word.

    ``form`` is the near word of largest count, the first in code-point order
    among equals, if it is at least ``ratio`` times as frequent, else null.
    ``root`` is where forms lead in the end, the word itself without a form.
    """
    words = written(count_words(documents, least_length, least_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words, crowd).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    has_form = -F.col("best.order") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, -F.col("best.order")).alias("form_n"),
    )
    found = written(found, "spelling-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
