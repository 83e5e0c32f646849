"""Text quality by naive-Bayes support vectors.

Indicators of byte trigrams are scaled by their log-count ratio between good
and poor texts, each text is brought to unit length, and a linear hinge-loss
model is fitted by dual coordinate descent.  Held-out margins of five folds
turn margins into probabilities.

Null and empty texts have no trigrams and get the probability of the constant
term.  Without labelled rows of both classes every text scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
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
from mailsift.llm.words import text_blocks

#: Labelled rows of each class that the model is fitted on, at most.
PER_CLASS = 3000


@dataclass
class QualityModel:
    """Ratio times weight and squared ratio of every trigram, and the curve
    from margins to probabilities."""

    amounts: np.ndarray
    squares: np.ndarray
    constant: float
    slope: float
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        margins = [
            self.amounts[found].sum() / max(1e-9, np.sqrt(self.squares[found].sum())) + self.constant
            for found in trigrams(texts)
        ]
        return probability(self.slope * np.array(margins, float) + self.offset)


def trigrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct hashed byte trigrams of each text."""
    seen = np.zeros(FEATURES, bool)
    for block in text_blocks(texts):
        data = block.data.astype(np.uint32)
        codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(14)
        for start, end in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
            own = codes[start : max(start, end - 2)]
            if len(own) < 20_000:
                yield np.unique(own).astype(np.int64)
            else:
                seen[own] = True
                found = np.flatnonzero(seen)
                seen[found] = False
                yield found


def fit_quality(documents: DataFrame, labels: DataFrame, label: Column | None = None, per_class: int = PER_CLASS) -> QualityModel:
    """Fit on labelled documents; ``label`` (default: column quality) is 1 for
    good texts and 0 for poor ones."""
    label = F.col("quality") if label is None else label
    found, values, class_weight = sample_labelled(documents, labels, label, trigrams, per_class)
    if len(set(values.tolist())) < 2:
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 0.0, 0.0)

    def fit(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ratios = log_count_ratios([found[i] for i in own], values[own])
        return ratios, fit_hinge([scaled(ratios, found[i]) for i in own], values[own], FEATURES)

    def scaled(ratios: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        amounts = ratios[features]
        return features, amounts / max(1e-9, np.sqrt(amounts @ amounts))

    margins, fold = np.zeros(len(found)), folds(len(found))
    for part in range(5):
        learn = np.flatnonzero(fold != part)
        if len(set(values[learn].tolist())) < 2:
            continue
        ratios, weights = fit(learn)
        for i in np.flatnonzero(fold == part):
            features, amounts = scaled(ratios, found[i])
            margins[i] = weights[features] @ amounts + weights[-1]
    slope, offset = fit_probability(margins, values, class_weight)
    ratios, weights = fit(np.arange(len(found)))
    return QualityModel(ratios * weights[:-1], ratios**2, float(weights[-1]), slope, offset)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Rows of (doc_id, score): the probability that a text is good.  Only
    doc_id and text are read; other columns are ignored."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # two arrays of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.scores(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double")
