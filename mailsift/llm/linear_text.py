"""Linear text classifiers: a bounded sample of labelled rows, hashed
features, dual coordinate descent and probability calibration.

Only the sample reaches the driver; its bound is a parameter.  Scoring runs
in Spark tasks over every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed features lie below this number.
FEATURES = 1 << 18

#: Takes a string column; yields the sorted distinct features of each row.
Extractor = Callable[[pa.Array], Iterator[np.ndarray]]


def sample_labelled(
    documents: DataFrame, labels: DataFrame, label: Column, extract: Extractor, per_class: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Features, labels and class weights of labelled rows: at most
    ``per_class`` with label 0 and as many with a higher one, chosen by a
    hash of doc_id.  The two weights restore the share that each kind has
    among all labelled rows."""
    marked = labels.select(F.col("doc_id").cast("bigint"), label.cast("int").alias("label"))
    marked = marked.where("doc_id is not null and label >= 0").groupBy("doc_id").agg(F.max("label").alias("label"))
    counts = {row.positive: row["count"] for row in marked.groupBy((F.col("label") > 0).alias("positive")).count().collect()}
    kinds = [
        marked.where(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for kind in ("label = 0", "label > 0")
    ]
    # At most 2 * per_class narrow rows, so the broadcast is bounded.
    chosen = F.broadcast(kinds[0].unionByName(kinds[1]))
    rows = documents.select(F.col("doc_id").cast("bigint"), "text").join(chosen, "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.astype("<i4").tobytes() for x in extract(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(found, pa.binary())], ["doc_id", "label", "features"]
            )

    got = rows.mapInArrow(features, "doc_id bigint, label int, features binary").collect()
    got.sort(key=lambda row: (row.doc_id, bytes(row.features)))
    values = np.array([row.label for row in got], int)
    total = np.bincount(values > 0, minlength=2)
    weight = np.array([counts.get(kind, 0) / max(1, total[int(kind)]) for kind in (False, True)])
    return [np.frombuffer(row.features, "<i4") for row in got], values, weight


def log_count_ratios(rows: list[np.ndarray], values: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Per feature: log of its smoothed share in class 1 over that in class 0."""
    shares = []
    for value in (1, 0):
        own = [row for row, v in zip(rows, values) if v == value]
        count = np.bincount(np.concatenate(own), minlength=FEATURES) if own else np.zeros(FEATURES)
        shares.append((count + smoothing) / (len(own) + 2 * smoothing))
    return np.log(shares[0] / shares[1])


def fit_hinge(
    rows: list[tuple[np.ndarray, np.ndarray]], values: np.ndarray, width: int, cost: float = 1.0, passes: int = 12
) -> np.ndarray:
    """Weights of a linear support-vector model by dual coordinate descent.

    Each row is (features, amounts).  The last of the ``width`` + 1 weights
    is the constant term.  The rarer class gets a higher cost.
    """
    weights = np.zeros(width + 1)
    signs = np.where(values == 1, 1.0, -1.0)
    share = np.array([np.mean(values != c) for c in (0, 1)])
    limits = cost * 2 * share[values]
    norms = np.array([float(amounts @ amounts) + 1.0 for _, amounts in rows])
    dual = np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            features, amounts = rows[i]
            gradient = signs[i] * (weights[features] @ amounts + weights[-1]) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), limits[i])
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[features] += step * amounts
                weights[-1] += step
                dual[i] = new
    return weights


def fit_probability(margins: np.ndarray, values: np.ndarray, class_weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (a logistic
    curve with softened targets, fitted by Newton steps)."""
    ones, zeros = np.sum(values == 1), np.sum(values == 0)
    target = np.where(values == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    weight = class_weight[values] / class_weight[values].mean()
    design = np.column_stack([margins, np.ones(len(margins))])
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = probability(design @ line)
        slope = design.T @ (weight * (p - target)) + 1e-3 * line
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        line -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(line[0]), float(line[1])


def probability(margin):
    """Logistic function, safe for large values."""
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def folds(size: int, parts: int = 5) -> np.ndarray:
    """A fixed random fold number for each of ``size`` rows."""
    return np.random.default_rng(11).permutation(size) % parts
