"""Document quality by a regularised quadratic discriminant.

Each text is reduced to a few transformed statistics. Both classes get a mean and
a covariance, shrunk towards a common diagonal so that it can be inverted; the
score comes from the difference of the two log densities, whose Mahalanobis
distances are solved with Cholesky factors computed once per model.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.common import held_out, materialise, read_table

STATISTICS = (
    "log_words", "log_word_length", "spread_word_length", "symbols", "capitals", "digits", "exclamations",
    "end_marks", "distinct_words", "repeated_pairs", "repeated_lines", "words_per_line",
)
SYMBOL_BYTES = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>{}[]\\^~_=+@", np.uint8))
END_BYTES = np.isin(np.arange(256), np.frombuffer(b".?;:", np.uint8))


@dataclass(frozen=True)
class DiscriminantSettings:
    """Shrinkage of a class covariance towards the diagonal of the pooled one, and the score's threshold."""

    shrinkage: float = 0.1
    floor: float = 1e-4
    threshold: float = 0.3


@dataclass(frozen=True)
class ClassDensity:
    """A normal density with the inverse Cholesky factor of its covariance at hand."""

    mean: np.ndarray
    covariance: np.ndarray
    inverse: np.ndarray = field(init=False)
    log_scale: float = field(init=False)

    def __post_init__(self) -> None:
        factor = np.linalg.cholesky(self.covariance)
        object.__setattr__(self, "inverse", np.linalg.inv(factor))
        object.__setattr__(self, "log_scale", float(np.log(np.diag(factor)).sum()))

    def log_density(self, x: np.ndarray) -> np.ndarray:
        """Up to the constant that both classes share."""
        return -0.5 * np.square((x - self.mean) @ self.inverse.T).sum(axis=1) - self.log_scale


@dataclass(frozen=True)
class QualityModel:
    """Densities of good and bad documents, and the line that turns their difference into log odds."""

    good: ClassDensity | None
    bad: ClassDensity | None
    slope: float
    intercept: float

    def score(self, x: np.ndarray) -> np.ndarray:
        margin = np.full(len(x), self.intercept)
        if self.good and self.bad and len(x):
            margin += self.slope * squash(self.good.log_density(x) - self.bad.log_density(x))
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def squash(difference: np.ndarray) -> np.ndarray:
    """Signed square root: log-density differences grow with the square of the distance."""
    return np.sign(difference) * np.sqrt(np.abs(difference))


def text_statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text; all zero without words."""
    data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
    words = data.split()
    n = len(words)
    if not n:
        return [0.0] * len(STATISTICS)
    lengths = np.fromiter(map(len, words), np.int64, n)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = int(lengths.sum())
    share = lambda k: float(np.sqrt(k / size))
    lines = [line for line in data.split(b"\n") if line.strip()]
    pairs = len(set(zip(words, words[1:])))
    return [
        float(np.log(n)),
        float(np.log(size / n)),
        float(np.log1p(lengths.std())),
        share(counts[SYMBOL_BYTES].sum()),
        share(counts[65:91].sum()),
        share(counts[48:58].sum()),
        share(counts[33]),
        share(counts[END_BYTES].sum()),
        float(np.log(len(set(words))) / np.log(n)) if n > 1 else 1.0,
        float(np.sqrt(1 - pairs / (n - 1))) if n > 1 else 0.0,
        float(np.sqrt(1 - len(set(lines)) / len(lines))),
        float(np.log(n / len(lines))),
    ]


def with_statistics(docs: DataFrame, *more: Column) -> DataFrame:
    """doc_id, the statistics of every text and any further columns."""

    @F.pandas_udf("array<double>")
    def statistics(text: pd.Series) -> pd.Series:
        return text.map(text_statistics)

    return docs.select("doc_id", statistics(F.coalesce("text", F.lit(""))).alias("statistics"), *more)


def _moments(rows: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Count, mean and covariance of the statistics per label, added up from partial sums of every task."""
    width = len(STATISTICS)

    def partial(batches):
        for batch in batches:
            for label, part in batch.groupby("label"):
                x = np.stack(part["statistics"])
                yield pd.DataFrame({"label": [int(label)], "sums": [[len(x), *x.sum(axis=0), *(x.T @ x).ravel()]]})

    sums = rows.mapInPandas(partial, "label int, sums array<double>")
    total = sums.select("label", F.posexplode("sums")).groupBy("label", "pos").agg(F.sum("col").alias("s"))
    found: dict[int, np.ndarray] = {}
    for row in total.collect():
        found.setdefault(row["label"], np.zeros(1 + width + width * width))[row["pos"]] = row["s"]
    moments = {}
    for label, s in found.items():
        mean = s[1 : width + 1] / s[0]
        moments[label] = (s[0], mean, s[width + 1 :].reshape(width, width) / s[0] - np.outer(mean, mean))
    return moments


def fit_quality(statistics: DataFrame, labels: DataFrame, settings: DiscriminantSettings = DiscriminantSettings()) -> QualityModel:
    """Fit both densities and the score's line on all labelled rows that are not held out.

    Without two classes among them, every text gets the share of good training
    rows (one half without any).
    """
    marks = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("label in (0, 1)")
    rows = materialise(statistics.join(marks.where(~held_out(F.col("doc_id"))), "doc_id").select("label", "statistics"))
    moments = _moments(rows)
    if len(moments) < 2:
        share = next(iter(moments), 0.5)
        return QualityModel(None, None, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    rows_in = sum(n for n, _, _ in moments.values())
    pooled = sum(n * np.diag(cov) for n, _, cov in moments.values()) / rows_in
    target = np.diag(np.maximum(pooled, settings.floor))

    def density(label: int) -> ClassDensity:
        _, mean, cov = moments[label]
        return ClassDensity(mean, (1 - settings.shrinkage) * cov + settings.shrinkage * target)

    plain = QualityModel(density(1), density(0), 1.0, 0.0)
    return QualityModel(plain.good, plain.bad, *_fit_line(rows, plain))


def _fit_line(rows: DataFrame, model: QualityModel, rounds: int = 25) -> tuple[float, float]:
    """Logistic regression on the squashed density difference, from a histogram of it.

    The histogram has 400 bins whatever the number of rows.
    """

    @F.pandas_udf("int")
    def bin_of(statistics: pd.Series) -> pd.Series:
        x = np.stack(statistics)
        return pd.Series(np.clip(np.rint(10 * squash(model.good.log_density(x) - model.bad.log_density(x))), -200, 200))

    bins = rows.groupBy("label", bin_of("statistics").alias("bin")).count().collect()
    x = np.array([[r["bin"] / 10, 1.0] for r in bins])
    y, n = np.array([r["label"] for r in bins]), np.array([r["count"] for r in bins], dtype=float)
    line = np.array([0.5, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (n * (y - p)) - 1e-2 * line
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        line = line + step * min(1.0, 2 / max(float(np.abs(step).max()), 1e-9))
    return float(line[0]), float(line[1])


def score_quality(statistics: DataFrame, model: QualityModel, threshold: float = 0.3, *more: str) -> DataFrame:
    """Score documents from 0 (bad) to 1 (good) by their statistics; further columns are carried along.

    A NULL or empty text has all statistics zero and is scored like any other.
    Every input row gives one result row.
    """

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(values)) if len(values) else [], dtype=float)

    scored = statistics.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("statistics").alias("score"), *more)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Train on the labelled documents and score all of them."""
    settings = DiscriminantSettings()
    statistics = materialise(with_statistics(read_table(spark, location, "documents")))
    model = fit_quality(statistics, read_table(spark, location, "labels"), settings)
    return score_quality(statistics, model, settings.threshold)
