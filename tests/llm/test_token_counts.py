"""Token counts of chunked texts against the model's own library."""

from __future__ import annotations

import os
import random

import pytest
from conftest import sentence
from sentencepiece import SentencePieceProcessor

from shoplytics.llm.pieces import default_model
from shoplytics.llm.token_counts import ChunkSettings, count_tokens

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")


@pytest.mark.parametrize("settings", [ChunkSettings(), ChunkSettings(size=100, overlap=3), ChunkSettings(size=31, overlap=1)])
def test_counts_equal_the_whole_encoding(make_docs, odd_rows, settings):
    rng = random.Random(5)
    # Texts without spaces, with a period that no chunk shares, or of characters that the model spells in bytes.
    odd = ["a" * 3000, "ab" * 1500, "日本語" * 400, "😀é\n" * 300, " " * 900, "\t\n " * 300, "</s> <unk> ▁" * 80, "x\x00y" * 90]
    odd += ["".join(rng.choices("aaab c", k=2000)) for _ in range(20)] + [sentence(9, 800)]
    rows = odd_rows + [(100 + k, text, "a") for k, text in enumerate(odd)]
    library = SentencePieceProcessor(model_file=default_model())
    expected = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, _ in rows]
    result = count_tokens(make_docs(rows), default_model(), settings=settings).collect()
    assert sorted(map(repr, (tuple(r)[:3] for r in result))) == sorted(map(repr, expected))
    assert all(r["over_limit"] == (r["n_tokens"] > 4096) for r in result)


def test_an_empty_table_has_no_counts(make_docs):
    assert count_tokens(make_docs([]), default_model()).collect() == []
