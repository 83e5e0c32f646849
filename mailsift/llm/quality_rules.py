"""Quality rules on words, lines and tokeniser fertility.

Two base rules reject very short texts and texts that mostly repeat
themselves.  The others measure how well a public vocabulary fits the text:
characters per token, the share of tokens that are single fallback bytes,
and the entropy of the tokens.  Natural text lies within a band for its
script; shuffled bytes fall outside.  Narrower bands come from the documents
themselves: texts of one language and about the same length have nearly the
same entropy and characters per token, while menus, symbol noise and lists of
repeated words lie far from the quartiles.  The fewer texts a group has, the
more the quartiles of all languages of its script count, and with few of these
what is usual for natural text; so texts are judged alike in tables of any size.

Words are runs of characters other than ASCII white space and are tokenised
one by one; each distinct word is tokenised only once per task.  Null and
empty texts have no words and fail the base rules.  Repeated rows get repeated
results, and copies count once in the bands.  The language is read from the
column ``lang`` if there is one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.llm.components import written
from mailsift.llm.vocabularies import vocabulary_path
from mailsift.llm.words import TextBlock, Words, mix, shingle_hashes, span_hasher, text_blocks, words_of

PIECE_MODEL = "piece_bpe_32k.model"
MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30
#: Distinct texts with which a group's own quartiles count as much as those of
#: the wider group; with more texts they soon count almost alone.
EVEN_TEXTS = 30
#: How far outside the quartiles a measure may lie, in interquartile ranges,
#: and the least range assumed, for groups of very similar texts.
ENTROPY_REACH, LEAST_ENTROPY_RANGE = 1.75, 0.07
CHARS_REACH, LEAST_CHARS_RANGE = 3.0, 0.03


@dataclass(frozen=True)
class Band:
    """What a script's natural text keeps within, whatever the other texts."""

    least_chars_per_token: float
    most_chars_per_token: float
    most_fallback_share: float
    least_entropy: float


#: Bands by script; a text's script is that of most of its letters.
BANDS = {
    "latin": Band(1.55, 7.0, 0.10, 3.0),
    "greek": Band(0.6, 6.0, 0.30, 3.0),
    "cyrillic": Band(1.0, 7.0, 0.20, 3.0),
    "semitic": Band(0.5, 6.0, 0.50, 3.0),
    "indic": Band(0.3, 6.0, 1.00, 3.0),
    "east_asian": Band(0.25, 4.0, 0.90, 3.0),
    "other": Band(0.2, 8.0, 1.00, 2.5),
}

_SCRIPTS = {name: i for i, name in enumerate(BANDS)}
#: Script by the first byte of a character; 255: not counted.
_SCRIPT_OF = np.full(256, 255, np.uint8)
for _first, _last, _name in (
    (0x41, 0x5A, "latin"),
    (0x61, 0x7A, "latin"),
    (0xC3, 0xC9, "latin"),
    (0xCE, 0xCF, "greek"),
    (0xD0, 0xD4, "cyrillic"),
    (0xD6, 0xDD, "semitic"),
    (0xE0, 0xE0, "indic"),
    (0xE3, 0xED, "east_asian"),
    (0xEE, 0xF4, "other"),
):
    _SCRIPT_OF[_first : _last + 1] = _SCRIPTS[_name]

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_INK = ~np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURES = ("chars_per_token", "fallback_share", "token_entropy")
_KINDS = {
    **dict.fromkeys(_COUNTS, "bigint"),
    **dict.fromkeys(_MEASURES, "double"),
    "base_failed": "boolean",
    "fits_script": "boolean",
    "script": "bigint",
}


class WordPieces:
    """Token ids of words under a sentencepiece model, kept for reuse until
    ``limit`` of them are known."""

    def __init__(self, path: str, limit: int = 600_000):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.fallback = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.number: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.int32)
        self.ends = np.zeros(1 << 14, np.int64)

    def numbers(self, hashes: np.ndarray, spans: Iterator[bytes]) -> np.ndarray:
        """Place in the table of each distinct word, given its hash and text."""
        if len(self.number) + len(hashes) > self.limit:
            self.clear()
        keys = hashes.tolist()
        new = [(key, text) for key, text in zip(keys, spans) if key not in self.number]
        if new:
            ids = self.model.encode([text.decode("utf-8", "replace") for _, text in new])
            first = len(self.number)
            self.number.update((key, first + i) for i, (key, _) in enumerate(new))
            ends = np.cumsum([len(x) for x in ids]) + (self.ends[first - 1] if first else 0)
            flat = np.fromiter((i for x in ids for i in x), np.int32)
            while len(self.ends) < first + len(new):
                self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
            while len(self.ids) < ends[-1]:
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ends[first : first + len(new)] = ends
            self.ids[ends[-1] - len(flat) : ends[-1]] = flat
        return np.fromiter(map(self.number.__getitem__, keys), np.int64, len(keys))

    def tokens(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of the numbered words in order, and how many each has."""
        ends = self.ends[numbers]
        starts = np.where(numbers > 0, self.ends[numbers - 1], 0)
        lengths = ends - starts
        place = np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        return self.ids[place], lengths


@lru_cache(maxsize=2)
def _word_pieces(path: str) -> WordPieces:
    return WordPieces(path)


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of keys equal to an earlier one, and those that have a later one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    return order[1:][same], order[:-1][same]


def _own(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within the same text."""
    return mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))


def duplicate_lines(block: TextBlock) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    data, offsets = block.data, block.offsets
    feeds = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], feeds + 1])
    starts = np.sort(starts, kind="stable")
    text = np.searchsorted(offsets, starts, side="right") - 1
    # An empty text starts where the next one does; its line has no word.
    ends = np.minimum(np.append(feeds, len(data))[np.searchsorted(feeds, starts)], offsets[np.minimum(text + 1, len(block))])
    ends = np.maximum(ends, starts)
    ink = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_INK[data], out=ink[1:])
    full = (starts < len(data)) & (ink[ends] > ink[np.minimum(starts, len(data))])
    starts, ends, text = starts[full], ends[full], text[full]
    starts, first = np.unique(starts, return_index=True)
    ends, text = ends[first], text[first]
    again, _ = _repeats(_own(span_hasher(data)(starts, ends), text))
    return np.bincount(text[again], minlength=len(block))


def repeated_words(words: Words) -> np.ndarray:
    """Words in windows of WINDOW words that occur twice or more in a text."""
    n, total = len(words.bounds) - 1, len(words.hashes)
    if total < WINDOW:
        return np.zeros(n, np.int64)
    text = np.repeat(np.arange(n), np.diff(words.bounds))
    inside = text[: total - WINDOW + 1] == text[WINDOW - 1 :]
    places = np.flatnonzero(inside)
    later, earlier = _repeats(_own(shingle_hashes(words.hashes, WINDOW)[places], text[places]))
    marked = np.zeros(total + 1, np.int64)
    hit = places[np.unique(np.concatenate([later, earlier]))]
    np.add.at(marked, hit, 1)
    np.subtract.at(marked, hit + WINDOW, 1)
    return np.bincount(text[np.cumsum(marked[:-1]) > 0], minlength=n)


def fertility(block: TextBlock, words: Words, chars: np.ndarray, pieces: WordPieces) -> np.ndarray:
    """Characters per token, share of fallback tokens and token entropy."""
    n, data = len(block), block.data
    hashes, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
    raw = data.tobytes()
    spans = (raw[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist()))
    ids, lengths = pieces.tokens(pieces.numbers(hashes, spans)[inverse])
    text = np.repeat(np.repeat(np.arange(n), np.diff(words.bounds)), lengths)
    tokens = np.bincount(text, minlength=n)
    fallback = np.bincount(text[pieces.fallback[ids]], minlength=n)
    keys = np.sort(text << 20 | ids)
    cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, int)
    counts = np.diff(cuts)
    weight = np.bincount(keys[cuts[:-1]] >> 20, counts * np.log2(counts), n) if len(keys) else np.zeros(n)
    some = np.maximum(tokens, 1)
    return np.stack([chars / some, fallback / some, np.log2(some) - weight / some])


def _scripts(block: TextBlock) -> np.ndarray:
    """Number of the script of most letters; ``other`` without letters."""
    kinds = _SCRIPT_OF[block.data]
    counts = np.stack([_per_text(kinds == i, block.offsets) for i in range(len(BANDS))])
    return np.where(counts.max(axis=0) > 0, counts.argmax(axis=0), _SCRIPTS["other"])


def measure_texts(texts: pa.Array, pieces: WordPieces) -> dict[str, np.ndarray]:
    """Every count and measure for each text, its script, and whether it breaks
    a base rule or fits the band of its script."""
    parts: list[dict[str, np.ndarray]] = []
    bands = np.array([[b.least_chars_per_token, b.most_chars_per_token, b.most_fallback_share, b.least_entropy] for b in BANDS.values()])
    for block in text_blocks(texts):
        words = words_of(block)
        n_words = np.diff(words.bounds)
        chars = _per_text(_INK[block.data] & _FIRST_BYTE[block.data], block.offsets)
        repeated = repeated_words(words)
        per_token, fallback, entropy = fertility(block, words, chars, pieces)
        scripts = _scripts(block)
        low, high, most_fallback, least_entropy = bands[scripts].T
        fits = (per_token >= low) & (per_token <= high) & (fallback <= most_fallback) & (entropy >= least_entropy)
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
        counts = (n_words, chars, _per_text(_SYMBOL[block.data], block.offsets), duplicate_lines(block), repeated)
        parts.append(
            dict(zip(_COUNTS, counts))
            | dict(zip(_MEASURES, (per_token, fallback, entropy)))
            | {"base_failed": failed, "fits_script": fits, "script": scripts.astype(np.int64)}
        )
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]} if parts else {}


def _learned_bands(texts: DataFrame) -> DataFrame:
    """Quartiles of the measures by language, script and length; the rows
    without language are for all languages of a script.

    ``texts`` has language, script, length, word_chars and the measures.  Texts
    are counted by level first, so no task holds the values of a large group.
    """

    def value(language: Column, measure: str) -> Column:
        return F.struct(language.alias("language"), F.lit(measure).alias("measure"), F.round(measure, 3).alias("level"))

    own, every = F.col("language"), F.lit(None).cast("string")
    values = F.array(*(value(language, measure) for language in (own, every) for measure in ("token_entropy", "chars_per_token")))
    levels = texts.distinct().select("script", "length", F.explode(values).alias("value"))
    levels = levels.groupBy("script", "length", "value").agg(F.count("*").alias("texts")).select("script", "length", "value.*", "texts")
    quartiles = F.percentile("level", F.array(F.lit(0.25), F.lit(0.75)), F.col("texts")).alias("quartiles")
    bands = levels.groupBy("language", "script", "length", "measure").agg(quartiles, F.sum("texts").alias("texts"))
    of = {name: F.max(F.when(F.col("measure") == name, F.col("quartiles"))).alias(name) for name in ("token_entropy", "chars_per_token")}
    return bands.groupBy("language", "script", "length").agg(F.max("texts").alias("texts"), *of.values())


def _usual(length: Column, script: Column) -> dict[str, Column]:
    """Quartiles to expect where there are no texts to learn from.

    The entropy of natural text in the Latin script grows with its tokens and
    levels off; other scripts, whose tokens are partly single bytes, get the
    least entropy of their band.  Languages differ too much in characters per
    token, so these get the whole band of the script.
    """
    bands = F.lit([x for band in BANDS.values() for x in (band.least_entropy, band.least_chars_per_token, band.most_chars_per_token)])
    entropy, low, high = (F.get(bands, (3 * script + i).cast("int")) for i in range(3))
    steps = length / 2 + 0.25  # doublings of the number of tokens
    latin = F.lit(6.85) - 1.8 * F.pow(F.lit(2.0), (5.5 - steps) / 1.8)
    entropy = F.when(script == _SCRIPTS["latin"], latin).otherwise(entropy)
    return {"token_entropy": F.array(entropy, entropy + 0.2), "chars_per_token": F.array(low, high)}


def _blended(own: Column, measure: str, wider: Column) -> Column:
    """Quartiles of a group, drawn to those of a wider one if its texts are few."""
    texts = F.coalesce(own["texts"], F.lit(0)).cast("double")
    weight = texts * texts / (texts * texts + EVEN_TEXTS**2)
    return F.transform(wider, lambda value, i: weight * F.coalesce(F.get(own[measure], i), value) + (1 - weight) * value)


def _judged(documents: DataFrame, carried: list[str], vocabulary: str | None) -> tuple[DataFrame, Column, Column]:
    """Rows with the carried columns, and as columns of these rows a struct of
    all measures and the verdict."""
    path, text = vocabulary_path(PIECE_MODEL, vocabulary), documents.columns.index("text")
    places = [documents.columns.index(name) for name in carried]
    # Longer than the name of any carried column, so different from all.
    name, own, every = (word.ljust(max(map(len, carried)) + 1, "_") for word in ("measures", "own_band", "all_band"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = measure_texts(batch.column(text), _word_pieces(path))
                measures = pa.StructArray.from_arrays([pa.array(found[kind]) for kind in _KINDS], list(_KINDS))
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in places), measures], [*carried, name])
        # Later tasks of this worker may need the memory for other work, and few
        # words of one task come again in the next.
        _word_pieces(path).clear()
        pa.default_memory_pool().release_unused()

    kinds = T.StructType([T.StructField(kind, T.DataType.fromDDL(of)) for kind, of in _KINDS.items()])
    schema = T.StructType([*(documents.schema[i] for i in places), T.StructField(name, kinds)])
    rows = written(documents.mapInArrow(measure, schema), "measured-texts")

    found = F.col(name)
    tokens = F.round(found["word_chars"] / F.nullif(found["chars_per_token"], F.lit(0.0)))
    group = {
        "language": F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in carried else F.lit(""),
        "script": found["script"],
        "length": F.floor(2 * F.log2(tokens)),  # two steps for each doubling
    }
    passed = rows.where(~found["base_failed"] & found["fits_script"])
    columns = [column.alias(key) for key, column in group.items()]
    columns += [found[key].alias(key) for key in ("word_chars", "chars_per_token", "token_entropy")]
    bands = written(_learned_bands(passed.select(*columns)), "quality-bands")
    for band, chosen, keys in ((own, "language is not null", ("language", "script", "length")), (every, "language is null", ("script", "length"))):
        same = reduce(and_, (group[key] == F.col(band)[key] for key in keys))
        rows = rows.join(bands.where(chosen).select(F.struct("*").alias(band)), same, "left")

    usual = _usual(group["length"], group["script"])
    entropy, chars = (
        _blended(F.col(own), measure, _blended(F.col(every), measure, usual[measure])) for measure in ("token_entropy", "chars_per_token")
    )
    per_token = found["chars_per_token"]
    entropy_margin = ENTROPY_REACH * F.greatest(entropy[1] - entropy[0], F.lit(LEAST_ENTROPY_RANGE))
    chars_margin = CHARS_REACH * F.greatest(chars[1] - chars[0], F.lit(LEAST_CHARS_RANGE))
    fits = F.coalesce(found["token_entropy"] >= entropy[0] - entropy_margin, F.lit(True))
    fits &= F.coalesce(per_token.between(chars[0] - chars_margin, chars[1] + chars_margin), F.lit(True))
    return rows, found, ~found["base_failed"] & found["fits_script"] & fits


def score_rules(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Rows of doc_id, the counts, the measures, base_failed and kept.
    ``vocabulary`` is the folder of tokenizer files (default: TOKENIZER_DIR)."""
    carried = [name for name in ("doc_id", "lang") if name in documents.columns]
    rows, found, kept = _judged(documents.select(*carried, "text"), carried, vocabulary)
    return rows.select(
        F.col("doc_id").cast("bigint"), *(found[name].alias(name) for name in (*_COUNTS, *_MEASURES, "base_failed")), kept.alias("kept")
    )


def keep_good(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The rows, with all their columns, that no rule rejects."""
    rows, _, kept = _judged(documents, documents.columns, vocabulary)
    return rows.where(kept).select(*(rows[f"`{name}`"] for name in documents.columns))
