"""Toxicity by a classifier chain.

Categories are predicted one after the other by linear models.  Each model
sees the telling word beginnings of a text and the probabilities that the
categories before it got.  While fitting, those probabilities come from
models that have not seen the row (out-of-fold), so later models learn how
far earlier ones can be trusted.

Words are compared in lower case (A-Z).  A feature is a whole word or its
first 4, 5 or 6 bytes; only features that are much more frequent in one class
take part, so the length of a text doesn't drown a single abusive passage.
Null and empty texts have no features.  A category without labelled rows of
both kinds has probability 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.linear_text import (
    FEATURES,
    fit_hinge,
    fit_probability,
    folds,
    log_count_ratios,
    probability,
    sample_labelled,
)
from mailsift.llm.words import LOWER, span_hasher, text_blocks, words_of

PER_CLASS = 3000
PREFIXES = (4, 5, 6)
#: A feature takes part if its log-count ratio is at least this far from 0.
TELLING = 2.5


@dataclass
class Link:
    """One category's model: weights of features, earlier probabilities and
    the constant, and the curve from margins to probabilities."""

    name: str
    weights: np.ndarray
    earlier: np.ndarray
    slope: float
    offset: float


def word_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct hashed words and word beginnings of each text."""
    for codes, bounds in _codes(texts):
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield np.unique(codes[:, start:end])


def _codes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block: one row of codes for each kind of feature, one column for
    each word, and where each text's words begin."""
    shift = np.uint64(64 - FEATURES.bit_length() + 1)
    for block in text_blocks(texts):
        words = words_of(block, lower=True)
        hashes = span_hasher(LOWER[block.data])
        kinds = [words.hashes, *(hashes(words.starts, np.minimum(words.starts + n, words.ends)) for n in PREFIXES)]
        yield np.stack([kind >> shift for kind in kinds]).astype(np.int64), words.bounds


def fit_chain(
    documents: DataFrame, labels: DataFrame, categories: dict[str, str], per_class: int = PER_CLASS
) -> list[Link]:
    """Fit one link for each category, in order.  A category is a
    condition over the columns of ``labels``.  The rows are at most ``per_class`` with any category
    and as many with none."""
    code = sum((F.coalesce(F.expr(c).cast("int"), F.lit(0)) * 2**i for i, c in enumerate(categories.values())), F.lit(0))
    found, codes, class_weight = sample_labelled(documents, labels, code, word_features, per_class)
    fold = folds(len(found))
    earlier = np.zeros((len(found), 0))
    links = []
    for i, name in enumerate(categories):
        values = codes >> i & 1
        if len(set(values.tolist())) < 2:
            links.append(Link(name, np.zeros(FEATURES), np.zeros(i), 0.0, -500.0))
            earlier = np.column_stack([earlier, np.zeros(len(found))])
            continue
        margins = np.zeros(len(found))
        for part in range(5):
            learn, rest = np.flatnonzero(fold != part), np.flatnonzero(fold == part)
            weights = _fit_link(found, earlier, values, learn)
            margins[rest] = [_margin(weights, found[row], earlier[row]) for row in rest]
        slope, offset = fit_probability(margins, values, class_weight)
        weights = _fit_link(found, earlier, values, np.arange(len(found)))
        # The constant joins the offset, so texts without telling words need no work.
        links.append(Link(name, weights[:FEATURES], weights[FEATURES:-1], slope, offset + slope * weights[-1]))
        earlier = np.column_stack([earlier, probability(slope * margins + offset)])
    return links


def _fit_link(found: list[np.ndarray], earlier: np.ndarray, values: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Weights of the telling features, the earlier probabilities and the
    constant, learnt from the rows ``own``."""
    ratios = log_count_ratios([found[i] for i in own], values[own])
    telling = np.abs(ratios) >= TELLING
    extra = np.arange(FEATURES, FEATURES + earlier.shape[1])
    rows = []
    for i in own:
        features = found[i][telling[found[i]]]
        rows.append((np.concatenate([features, extra]), np.concatenate([np.ones(len(features)), earlier[i]])))
    return fit_hinge(rows, values[own], FEATURES + earlier.shape[1])


def _margin(weights: np.ndarray, features: np.ndarray, earlier: np.ndarray) -> float:
    return weights[features].sum() + weights[FEATURES:-1] @ earlier + weights[-1]


def chain_probabilities(links: list[Link], texts: pa.Array) -> np.ndarray:
    """One row for each text, one column for each category."""
    used = np.zeros(FEATURES, bool)
    for link in links:
        used |= link.weights != 0
    parts = [np.zeros((0, len(links)))]
    for codes, bounds in _codes(texts):
        _, places = np.nonzero(used[codes])
        features = codes[used[codes]]
        row = np.searchsorted(bounds, places, side="right") - 1
        pairs = np.unique(row * FEATURES + features)
        row, features = pairs // FEATURES, pairs % FEATURES
        out = np.zeros((len(bounds) - 1, len(links)))
        for i, link in enumerate(links):
            margin = np.bincount(row, link.weights[features], len(out)) + out[:, :i] @ link.earlier
            out[:, i] = probability(link.slope * margin + link.offset)
        parts.append(out)
    return np.concatenate(parts)


def score_toxicity(documents: DataFrame, links: list[Link]) -> DataFrame:
    """Rows of doc_id and a probability for each category, named as the
    links; other columns of the input are ignored."""
    shared = documents.sparkSession.sparkContext.broadcast(links)  # arrays of fixed size
    names = [link.name for link in links]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = chain_probabilities(shared.value, batch.column("text"))
            columns = [batch.column("doc_id"), *(pa.array(found[:, i], pa.float64()) for i in range(len(names)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names])

    schema = ", ".join(["doc_id bigint", *(f"`{name}` double" for name in names)])
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, schema)


def drop_toxic(documents: DataFrame, links: list[Link], category: str, threshold: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose probability for ``category``
    is below ``threshold``."""
    shared = documents.sparkSession.sparkContext.broadcast(links)
    place, text = [link.name for link in links].index(category), documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(chain_probabilities(shared.value, batch.column(text))[:, place] < threshold))

    return documents.mapInArrow(keep, documents.schema)
