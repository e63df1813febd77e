"""The best phrases against SQL that counts every phrase."""

from __future__ import annotations

import random

import duckdb
import pytest
from conftest import SYLLABLES

from shoplytics.llm.phrases import PhraseSettings, best_phrases
from shoplytics.llm.reference_sql import BEST_PHRASES


def phrase_rows():
    """Random words with some fixed phrases among them, odd characters and languages."""
    rng = random.Random(3)
    fixed = ["new york city", "per se", "Ad hoc ad hoc", "été à la plage", "x, y", "one two\tthree  four five"]
    rows = []
    for k in range(500):
        words = [rng.choice(fixed) if rng.random() < 0.15 else rng.choice(SYLLABLES[: 4 + k % 12]) for _ in range(60)]
        rows.append((k, rng.choice(" . ,;:!?\n\r\x0b\x0c").join([" ".join(words[:25]), " ".join(words[25:])]), ("en", "fr", None)[k % 3]))
    rows += [(600, None, "en"), (601, "", "en"), (602, "only three words", "de"), (603, " .\n. ", None), (604, "a\x00b   " * 40, "und")]
    return rows + rows[:40]


def expected(rows, best):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?)", rows)
    return [r for r in con.execute(BEST_PHRASES).fetchall() if r[1] <= best]


@pytest.mark.parametrize(
    "settings", [PhraseSettings(), PhraseSettings(best=25, turn=6, most_in_turn=40, bits=1 << 10)], ids=["default", "many turns"]
)
def test_best_phrases_equal_plain_counting(spark, settings):
    rows = phrase_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'w' as word", "1 as n", "2 as w1")
    result = [tuple(r) for r in best_phrases(docs.repartition(5), settings).collect()]
    assert len(result) > 50
    assert sorted(result) == sorted(expected(rows, settings.best))


def test_tables_without_phrases(spark):
    docs = spark.createDataFrame([(1, "just some words", "en")], "doc_id long, text string, lang string")
    assert best_phrases(docs).collect() == [] == best_phrases(docs.limit(0)).collect()
