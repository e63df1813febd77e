"""Both text classifiers learn a planted signal and carry it to documents that took no part in training."""

from __future__ import annotations

import random
import zlib

import pytest
from conftest import sentence

from shoplytics.llm.quality import fit_quality, score_quality, with_statistics
from shoplytics.llm.toxicity import NgramSettings, fit_toxicity, score_toxicity

SETTINGS = NgramSettings(buckets=1 << 14, smoothing=3.0, regularisation=1e-4)


@pytest.fixture(scope="module")
def labelled(spark, make_docs, odd_rows):
    """Documents with two made-up insults and with shouted symbols, and their labels."""
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(100, 500):
        words = sentence(i, 50).split()
        toxic, good = int(i % 3 == 0), int(i % 4 != 0)
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["zurgwit", "vexxobrain"]))
        if not good:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), "s"))
        labels.append((i, good, toxic))
    labels += [(None, 1, 1), (1, None, None), (9999, 1, 0)]
    return make_docs(rows + odd_rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def check(scored, labels, label, odd_rows):
    rows = scored.collect()
    truth = {r["doc_id"]: r[label] for r in labels.collect()}
    assert len(rows) == 400 + len(odd_rows)
    assert all(0 <= r["score"] <= 1 for r in rows)
    ids = [r for r in rows if r["doc_id"] is not None]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in ids)
    unseen = [r for r in ids if r["held_out"] and r["doc_id"] >= 100]
    right = sum(r["predicted"] == truth[r["doc_id"]] for r in unseen)
    assert len(unseen) > 50 and right >= 0.95 * len(unseen)


def test_toxicity(labelled, odd_rows):
    docs, labels = labelled
    check(score_toxicity(docs, fit_toxicity(docs, labels, SETTINGS)), labels, "toxic", odd_rows)


def test_quality(labelled, odd_rows):
    docs, labels = labelled
    statistics = with_statistics(docs)
    check(score_quality(statistics, fit_quality(statistics, labels)), labels, "quality", odd_rows)


def test_one_class_or_no_labels_give_a_constant(labelled):
    docs, labels = labelled
    few = docs.where("doc_id < 110")
    for part, low, high in ((labels.limit(0), 0.5, 0.5), (labels.where("toxic = 0 and quality = 1"), 0.0, 1.0)):
        toxic = {r["score"] for r in score_toxicity(few, fit_toxicity(docs, part, SETTINGS)).collect()}
        statistics = with_statistics(few)
        good = {r["score"] for r in score_quality(statistics, fit_quality(statistics, part)).collect()}
        assert len(toxic) == len(good) == 1
        assert abs(toxic.pop() - low) < 0.01 and abs(good.pop() - high) < 0.01
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels, SETTINGS)).collect() == []
