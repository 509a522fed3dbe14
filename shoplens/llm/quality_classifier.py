"""A text classifier: a linear support vector machine on naive Bayes features.

A text's features say which byte n-grams it holds, hashed to a fixed number of buckets.
Each is scaled by the log of the ratio of its counts in the two classes. A linear model
with hinge loss is then fitted by dual coordinate descent.

Counts come from all labelled texts, added up in each task and then in Spark. The model is
fitted on the driver, on at most ``fit_rows`` of them, chosen by a hash of their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.rolling import Stretches
from shoplens.llm.tables import text_of

BUCKETS = 1 << 16
LENGTHS = (2, 4)
FIT_ROWS = 3000
EPOCHS = 12
COST = 1.0


def features(text: str) -> np.ndarray:
    """The sorted numbers of the buckets that a text's n-grams fall in."""
    data = b" " + text.encode() + b" "
    stretches = Stretches(data)
    seen = np.zeros(BUCKETS, bool)
    for size in LENGTHS:
        if len(data) >= size:
            seen[(stretches.every(size) >> np.uint64(48)).astype(np.int64)] = True
    return np.flatnonzero(seen).astype(np.int32)


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = COST, epochs: int = EPOCHS) -> np.ndarray:
    """Weights of scaled features, the last one the bias, by dual coordinate descent."""
    weights = np.zeros(BUCKETS + 1)
    signs = np.where(labels > 0, 1.0, -1.0)
    share = np.array([max((signs == s).mean(), 1e-9) for s in signs])
    limits = cost * 0.5 / share  # both classes weigh the same
    scaled = []
    for row in rows:
        values = ratios[row]
        scaled.append(np.append(values / max(np.linalg.norm(values), 1e-9), 1.0))
    places = [np.append(row, BUCKETS) for row in rows]
    duals, random = np.zeros(len(rows)), np.random.default_rng(1)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            gradient = signs[i] * (weights[places[i]] @ scaled[i]) - 1
            new = min(max(duals[i] - gradient / (scaled[i] @ scaled[i]), 0.0), limits[i])
            if new != duals[i]:
                weights[places[i]] += (new - duals[i]) * signs[i] * scaled[i]
                duals[i] = new
    return weights


@dataclass(frozen=True)
class Classifier:
    ratios: np.ndarray
    weights: np.ndarray

    def margin(self, text: str) -> float:
        found = features(text)
        values = self.ratios[found]
        return float(self.weights[found] @ values / max(np.linalg.norm(values), 1e-9) + self.weights[-1])

    def score(self, text: Column) -> Column:
        """From 0 to 1: how likely a text is of class 1. NULL counts as empty."""
        model = self

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series([1 / (1 + np.exp(-2 * np.clip(model.margin(t or ""), -50, 50))) for t in texts], dtype=float)

        return scored(text)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts[label, features(text)] += 1
    held = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"bucket": held, "zeros": counts[0, held], "ones": counts[1, held]})


def train(labelled: DataFrame, fit_rows: int = FIT_ROWS, text_col: str = "text", label_col: str = "label") -> Classifier:
    """Learn from rows with a text and a label 0 or 1; rows with other labels don't count.

    Without any row, or with one class only, all texts score alike.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(text_of(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    parts = rows.mapInPandas(_counted, "bucket int, zeros long, ones long")
    # At most one row for each bucket.
    counts = parts.groupBy("bucket").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")).toPandas()
    zeros, ones = np.ones(BUCKETS), np.ones(BUCKETS)
    zeros[counts["bucket"]] += counts["zeros"]
    ones[counts["bucket"]] += counts["ones"]
    ratios = np.log((ones / ones.sum()) / (zeros / zeros.sum()))

    @F.pandas_udf("array<int>")
    def held(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    some = rows.orderBy(F.xxhash64("text"), "label").limit(fit_rows).select("label", held("text").alias("held")).toPandas()
    if not len(some):
        return Classifier(ratios, np.zeros(BUCKETS + 1))
    return Classifier(ratios, fit_hinge([np.asarray(x, np.int64) for x in some["held"]], some["label"].to_numpy(), ratios))
