"""Quality rules on repetition inside a document, from a suffix array of its words.

Common-prefix intervals of the suffix array are the maximal repeated word
strings. The union of their spans gives the covered share of the text and the
highest interval gives its longest repeat; a document is dropped when either
passes its limit, or when one of the plain rules fails.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.common import chunks, mix64, read_table
from shoplytics.llm.suffixes import covered, longest_repeats

SYMBOLS = "#*$%&|<>"
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_covered long, longest_repeat long"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Limits of the rules.

    A repeat counts towards the covered share from ``min_repeat_words`` on.
    ``max_repeat_share`` bounds the longest repeat as a share of the text, and
    applies from ``min_long_repeat`` words on, so that a line quoted twice in a
    short text is no reason to drop it.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    min_repeat_words: int = 5
    max_covered_share: float = 0.5
    max_repeat_share: float = 0.4
    min_long_repeat: int = 30


def _measure(run: list[bytes], min_repeat: int) -> list[tuple]:
    words = [data.split() for data in run]
    counts = np.array([len(w) for w in words])
    ends = np.cumsum(counts + 1)
    owner = np.repeat(np.arange(len(run)), counts + 1)
    # A word's symbol depends on its document, so a repeat never spans two documents.
    symbols = np.zeros(ends[-1], dtype=np.uint64)
    is_word = np.ones(ends[-1], dtype=bool)
    is_word[ends - 1] = False
    symbols[is_word] = np.fromiter((hash(w) for doc in words for w in doc), np.int64, counts.sum()).view(np.uint64)
    symbols[~is_word] = np.uint64(0x9E3779B97F4A7C15)
    symbols = mix64(symbols ^ mix64(owner.astype(np.uint64) + np.uint64(1)))
    repeat = longest_repeats(symbols)
    repeat[~is_word] = 0

    def per_document(length: int, at_least: int) -> np.ndarray:
        at = np.flatnonzero(repeat >= at_least)
        mask = covered(at, repeat[at] if length == 0 else np.full(len(at), length), len(repeat))
        return np.bincount(owner[mask], minlength=len(run))

    windows = per_document(3, 3)
    spans = per_document(0, min_repeat)
    longest = np.maximum.reduceat(repeat, ends - counts - 1)
    rows = []
    for i, data in enumerate(run):
        lines = [line for line in data.split(b"\n") if line.strip()]
        rows.append(
            (
                int(counts[i]),
                sum(len(w) for w in words[i]) - _continuation_bytes(data),
                sum(data.count(s.encode()) for s in SYMBOLS),
                len(lines) - len(set(lines)),
                int(windows[i]),
                int(spans[i]),
                int(longest[i]),
            )
        )
    return rows


def _continuation_bytes(data: bytes) -> int:
    return 0 if data.isascii() else int(np.count_nonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80))


def repetition_rules(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """Measure repetition in every whole text and judge it.

    Words are runs of characters other than ASCII white space. A NULL or empty
    text has no words and fails the length rule. Every input row gives one
    result row, repeated ids included; columns other than ``doc_id`` and
    ``text`` are ignored. An empty table gives an empty result.
    """
    min_repeat = limits.min_repeat_words

    @F.pandas_udf(MEASURES)
    def measure(text: pd.Series) -> pd.DataFrame:
        names = [x.split()[0] for x in MEASURES.split(", ")]
        return pd.DataFrame([row for run in chunks(text) for row in _measure(run, min_repeat)], columns=names)

    m = docs.select("doc_id", measure("text").alias("m")).select("doc_id", "m.*")
    words = F.greatest("n_words", F.lit(1))
    failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_word_percent * F.col("n_words")
    )
    long_repeat = (F.col("longest_repeat") >= limits.min_long_repeat) & (
        F.col("longest_repeat") / words > limits.max_repeat_share
    )
    repetitive = (F.col("n_covered") / words > limits.max_covered_share) | long_repeat
    return m.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~repetitive).alias("kept"), "n_covered", "longest_repeat",
    )


def repetition_report(spark: SparkSession, location: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    return repetition_rules(read_table(spark, location, "documents"))
