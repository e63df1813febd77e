"""Exact token counts of whole texts, also of huge ones.

The model's own library counts short texts as they are. A huge text is encoded in
chunks that overlap, so that memory doesn't grow with its length. Each token of a chunk has
its place in the text. A token that both chunks have at the same place proves a
stable boundary: in a byte-pair encoding, a run of tokens is the right one if each two
neighbours are, and on both sides of such a token all neighbours come from one chunk. The
first chunk counts up to there and the next one from there on. Where the overlap has no
common token, it is widened until there is one, at most to the whole chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from shoplytics.llm.common import read_table
from shoplytics.llm.pieces import default_model

BYTE = 6


@dataclass(frozen=True)
class ChunkSettings:
    """Characters in a chunk and in its first overlap with the next one."""

    size: int = 50_000
    overlap: int = 200


class TokenCounter:
    """Counts the tokens that a SentencePiece model of the byte-pair kind gives for a text."""

    def __init__(self, model: bytes, settings: ChunkSettings = ChunkSettings()) -> None:
        self.settings = settings
        self.whole = SentencePieceProcessor(model_proto=model)
        proto = model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep every character as it is are supported")
        if proto.trainer_spec.model_type != model_pb2.TrainerSpec.BPE:
            raise ValueError("only byte-pair models are supported")
        self.prefix = int(rules.add_dummy_prefix)
        # A later chunk begins inside the text and gets no space before it.
        rules.add_dummy_prefix = False
        self.inner = SentencePieceProcessor(model_proto=proto.SerializeToString())
        # Characters of each token; of the bytes that spell a character, the first counts.
        spelled = [int(p.piece[1:-1], 16) if p.type == BYTE else -1 for p in proto.pieces]
        self.chars = np.array([len(p.piece) if b < 0 else int(b & 0xC0 != 0x80) for p, b in zip(proto.pieces, spelled)])
        if spelled.count(-1) != len(spelled) - 256:
            raise ValueError("only models that spell unknown characters in bytes are supported")

    def _tokens(self, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the text between two places, and the place where each begins."""
        ids = np.array((self.inner if begin else self.whole).encode(text[begin:end], num_threads=1), dtype=np.int64)
        starts = begin + np.cumsum(self.chars[ids]) - self.chars[ids] - (0 if begin else self.prefix)
        return ids, starts

    def count(self, text: str) -> int:
        """Number of tokens of a whole text."""
        size, overlap = self.settings.size, self.settings.overlap
        if len(text) <= size:
            return len(self.whole.encode(text, num_threads=1))
        total, begin, end = 0, 0, size
        ids, starts = self._tokens(text, begin, end)
        while end < len(text):
            width = overlap
            while True:
                # At its widest, the next chunk begins where this one does and needs no common token.
                after = max(end - width, begin)
                until = min(after + max(size, 2 * width), len(text))
                more, places = self._tokens(text, after, until)
                if after == begin:
                    ids, starts = more, places
                    break
                stable = self._common(ids, starts, more, places)
                if stable:
                    total += stable[0]
                    ids, starts = more[stable[1] :], places[stable[1] :]
                    begin = int(starts[0])
                    break
                width *= 2
            end = until
        return total + len(ids)

    def _common(self, ids, starts, more, places) -> tuple[int, int] | None:
        """The first token that both chunks have at the same place, as its number in each."""
        # Bytes inside a character have no place of their own.
        left = np.flatnonzero((starts >= places[0]) & (self.chars[ids] > 0))
        right = np.flatnonzero(self.chars[more] > 0)
        _, i, k = np.intersect1d(starts[left], places[right], assume_unique=True, return_indices=True)
        same = np.flatnonzero(ids[left[i]] == more[right[k]])
        return (int(left[i[same[0]]]), int(right[k[same[0]]])) if len(same) else None


@lru_cache(maxsize=1)
def load_counter(model: bytes, settings: ChunkSettings) -> TokenCounter:
    """The counter of a model file's content, built once per Python process."""
    return TokenCounter(model, settings)


def count_tokens(
    docs: DataFrame, model_file: str, limit: int = 4096, settings: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more than ``limit`` tokens.

    The driver reads the model file and hands it to the tasks. No begin, end or special tokens are
    added; their names inside a text are ordinary text. A NULL or empty text has no tokens.
    Each input row gives one result row; only ``doc_id`` and ``text`` are read.
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = load_counter(shared.value, settings)
        for texts in batches:
            yield texts.map(lambda t: counter.count(t) if t else 0).astype("int64")

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = docs.select("doc_id", n_bytes, tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Token count of every document."""
    return count_tokens(read_table(spark, location, "documents"), default_model())
