"""A linear classifier of feature vectors, and what it takes images for that it has not seen.

Classes are told apart by their means and the spread within classes (linear
discriminant analysis). Both follow from sums, so one pass over the vectors
trains the classifier without each part of the data: the sums of that part are
taken away from the total.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions.vectors import to_vector
from pomona.operators.reduction import arrow_matrix, gram_by_group

FOLDS = 5
SHRINK = 0.1
"""Share of the mean variance in the spread, which steadies it where images are few."""


@dataclass
class Classifier:
    """A score per label is ``weights @ vector + bias``; the highest wins."""

    labels: list[str]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def from_sums(cls, labels: list[str], counts: np.ndarray, sums: np.ndarray, gram: np.ndarray) -> Classifier:
        """``counts`` and ``sums`` have a row per label; labels without vectors are left out."""
        seen = counts > 0
        n, means = counts[seen], sums[seen] / counts[seen, None]
        within = (gram - (means * n[:, None]).T @ means) / max(1, n.sum() - len(n))
        level = np.trace(gram) / max(1, n.sum()) / len(gram)
        spread = (1 - SHRINK) * within + SHRINK * max(np.trace(within) / len(gram), 1e-9 * level, 1e-30) * np.eye(len(gram))
        weights = np.linalg.solve(spread, means.T).T
        return cls([x for x, s in zip(labels, seen) if s], weights, np.log(n / n.sum()) - (weights * means).sum(axis=1) / 2)

    def predict(self, x: np.ndarray) -> list[str]:
        return [self.labels[i] for i in (x @ self.weights.T + self.bias).argmax(axis=1)]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per label: label, weights, bias."""
        rows = list(zip(self.labels, self.weights.tolist(), self.bias.tolist()))
        spark.createDataFrame(rows, "label string, weights array<double>, bias double").write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        rows = spark.read.parquet(path).orderBy("label").collect()
        return cls([r["label"] for r in rows], np.array([r["weights"] for r in rows]), np.array([r["bias"] for r in rows]))


def train(vectors: DataFrame, dim: int) -> tuple[Classifier, list[Classifier]]:
    """The classifier of all ``vectors`` (fold, label, features), and for each fold one that has not seen it."""
    grams = np.zeros((FOLDS, dim, dim))
    for r in gram_by_group(vectors, "fold", "features", dim).collect():  # one row per fold
        grams[r["fold"]] = np.frombuffer(r["gram"]).reshape(dim, dim)
    by_label = vectors.groupBy("fold", "label").agg(Summarizer.metrics("count", "sum").summary(to_vector("features")).alias("s")).select("fold", "label", "s.count", "s.sum").collect()
    labels = sorted({r["label"] for r in by_label})
    at = {x: i for i, x in enumerate(labels)}
    counts, sums = np.zeros((FOLDS, len(labels))), np.zeros((FOLDS, len(labels), dim))
    for r in by_label:
        counts[r["fold"], at[r["label"]]], sums[r["fold"], at[r["label"]]] = r["count"], r["sum"].toArray()
    every = Classifier.from_sums(labels, counts.sum(axis=0), sums.sum(axis=0), grams.sum(axis=0))
    rest = lambda values, fold: values.sum(axis=0) - values[fold]
    unseen = [Classifier.from_sums(labels, rest(counts, f), rest(sums, f), rest(grams, f)) if rest(counts, f).any() else every for f in range(FOLDS)]
    return every, unseen


def classified(vectors: DataFrame, dim: int) -> tuple[DataFrame, Classifier | None]:
    """What a classifier that has not seen a path takes its vector for: path, label, predicted. Also the classifier of all vectors.

    ``vectors`` has path, label and features. If all vectors lie in one fold,
    nothing is left to train on without them, and the classifier of all is used.
    """
    vectors = vectors.withColumn("fold", F.pmod(F.xxhash64("path"), F.lit(FOLDS)).cast("int"))
    schema = "path string, label string, predicted string"
    if vectors.isEmpty():
        return vectors.sparkSession.createDataFrame([], schema), None
    every, unseen = train(vectors, dim)
    models = vectors.sparkSession.sparkContext.broadcast(unseen)

    def run(batches):
        for b in batches:
            for fold, model in enumerate(models.value):
                part = b.filter(pc.equal(b["fold"], fold))
                if part.num_rows:
                    yield part.select(["path", "label"]).append_column("predicted", pa.array(model.predict(arrow_matrix(part["features"], dim)), pa.string()))

    return vectors.select("path", "label", "fold", "features").mapInArrow(run, schema), every
