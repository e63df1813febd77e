"""Toxicity scores from a linear classifier over character n-grams.

Every n-gram feature is scaled by its naive Bayes log-count ratio between toxic
and clean documents before a logistic regression is fitted; n-grams whose ratio says
next to nothing are left out. The scaled features of a document have unit
length, which makes long and short texts comparable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.common import held_out, labelled_rows, materialise, mix64, read_table, summed_counts


@dataclass(frozen=True)
class NgramSettings:
    """Features and training.

    ``max_training_rows`` bounds the labelled sample that the classifier is
    fitted on; the rows with the smallest hash of their id are taken.
    ``smoothing`` is the number of documents, shared out like the classes, in
    which every n-gram is assumed to occur besides those counted. N-grams with a
    log-count ratio of less than ``min_ratio`` either way are no features.
    """

    lengths: tuple[int, ...] = (4, 5, 6)
    buckets: int = 1 << 20
    smoothing: float = 30.0
    min_ratio: float = 0.5
    regularisation: float = 1e-5
    iterations: int = 200
    max_training_rows: int = 8000


@dataclass(frozen=True)
class NgramModel:
    """Log-count ratio and weight of each hashed n-gram, and the intercept."""

    settings: NgramSettings
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def margin(self, text: str | None) -> float:
        """Log odds that a text is toxic."""
        at, values = unit_features(text, self.settings, self.ratios)
        return self.intercept + float(values @ self.weights[at])


def ngram_buckets(text: str | None, settings: NgramSettings) -> np.ndarray:
    """Distinct hash buckets of the character n-grams of a whole text, in lower case."""
    marks = np.zeros(settings.buckets, dtype=bool)
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    step = 1 << 16
    widest = max(settings.lengths)
    for begin in range(0, len(codes), step):
        part = codes[begin : begin + step + widest - 1].astype(np.uint64)
        rolling = np.zeros(len(part), dtype=np.uint64)
        for n in range(1, widest + 1):
            rolling = rolling[: len(part) - n + 1] * np.uint64(0x100000001B3) + part[n - 1 :]
            if n in settings.lengths:
                marks[(mix64(rolling + np.uint64(n)) % np.uint64(settings.buckets)).astype(np.int64)] = True
    return np.flatnonzero(marks)


def unit_features(text: str | None, settings: NgramSettings, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's telling n-grams, and their ratios scaled to unit length."""
    at = ngram_buckets(text, settings)
    at = at[ratios[at] != 0]
    values = ratios[at].astype(np.float64)
    return at, values / max(float(np.sqrt(values @ values)), 1e-12)


def _class_counts(train: DataFrame, settings: NgramSettings) -> np.ndarray:
    """Documents of each class (rows) that hold each n-gram (columns)."""

    def tally(batches: Iterator[pd.DataFrame], counts: np.ndarray) -> None:
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"]):
                counts[int(label) * settings.buckets + ngram_buckets(text, settings)] += 1

    return summed_counts(train.select("label", "text"), tally, 2 * settings.buckets).reshape(2, -1)


def fit_toxicity(docs: DataFrame, labels: DataFrame, settings: NgramSettings = NgramSettings()) -> NgramModel:
    """Fit on labelled documents that are not held out.

    Without two classes among them, every text gets the share of toxic training
    rows (one half without any).
    """
    rows = labelled_rows(docs, labels, "toxic", settings.max_training_rows)
    train = materialise(rows.repartition(16, "doc_id", "text"))
    sizes = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    none = np.zeros(settings.buckets, dtype=np.float32)
    if len(sizes) < 2:
        share = next(iter(sizes), 0.5)
        return NgramModel(settings, none, none, float(np.log((share + 1e-3) / (1 - share + 1e-3))))

    in_class = np.array([[sizes[0.0]], [sizes[1.0]]])
    rate = (_class_counts(train, settings) / settings.smoothing + in_class / in_class.sum()) / in_class
    ratios = np.log(rate[1] / rate[0])
    chosen = np.flatnonzero(np.abs(ratios) >= settings.min_ratio)
    ratios = np.where(np.abs(ratios) >= settings.min_ratio, ratios, 0).astype(np.float32)
    shared = train.sparkSession.sparkContext.broadcast(ratios)

    @F.udf(VectorUDT(), useArrow=False)
    def features(text: str) -> SparseVector:
        at, values = unit_features(text, settings, shared.value)
        return Vectors.sparse(len(chosen), np.searchsorted(chosen, at), values)

    if not len(chosen):
        return NgramModel(settings, none, none, 0.0)
    balanced = F.when(F.col("label") == 1, 0.5 / sizes[1.0]).otherwise(0.5 / sizes[0.0]) * int(in_class.sum())
    fitted = LogisticRegression(
        maxIter=settings.iterations, regParam=settings.regularisation, standardization=False, weightCol="weight"
    ).fit(train.select("label", balanced.alias("weight"), features("text").alias("features")))
    weights = none.copy()
    weights[chosen] = fitted.coefficients.toArray()
    return NgramModel(settings, ratios, weights, fitted.intercept)


def score_toxicity(docs: DataFrame, model: NgramModel, threshold: float = 0.5) -> DataFrame:
    """Score every whole text from 0 (clean) to 1 (toxic).

    A NULL text, or one without a telling n-gram, gets the score of the intercept
    alone.
    Every input row gives one result row; only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        margin = np.array([shared.value.margin(t) for t in text], dtype=float)
        return pd.Series(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Train on the labelled documents and score all of them."""
    docs, labels = read_table(spark, location, "documents"), read_table(spark, location, "labels")
    return score_toxicity(docs, fit_toxicity(docs, labels))
