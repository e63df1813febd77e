"""Repetition rules, main text of pages and piece encoding against plain versions."""

from __future__ import annotations

import collections
import os
import re

import pytest
import sentencepiece
from conftest import sentence

from shoplytics.llm.main_text import extract_main_text, main_text
from shoplytics.llm.pieces import PieceModel, decode_pieces, default_model, encode_run, encode_texts
from shoplytics.llm.repetition import repetition_rules


def plain_repetition(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = collections.Counter(zip(words, words[1:], words[2:]))
    inside = {k + j for k, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_repetition_measures_equal_plain_counts(make_docs, odd_rows):
    twice = sentence(1, 70)
    rows = odd_rows + [(20, f"{twice}\n{twice}", "a"), (21, sentence(2, 300), "a"), (22, f"x # y\nx # y\n{sentence(3)}", "a")]
    result = repetition_rules(make_docs(rows)).collect()
    assert sorted(map(repr, [(r["doc_id"], *r[1:6]) for r in result])) == sorted(
        repr((i, *plain_repetition(text))) for i, text, _ in rows
    )
    by_id = {r["doc_id"]: r for r in result}
    assert not by_id[20]["kept"] and by_id[20]["longest_repeat"] == 70 and by_id[20]["n_covered"] == 140
    assert by_id[21]["kept"] and by_id[22]["kept"]
    assert by_id[5]["base_failed"] and by_id[8]["base_failed"] and not by_id[1]["kept"]
    assert repetition_rules(make_docs([])).collect() == []


ARTICLE = "<p>First, a long paragraph with commas, and more text than the rest of this page has to offer.</p>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<nav><a href='/'>Home</a></nav><script>var t='</p>';</script>", ""),
        (f"<div class='menu'>Menu</div><div class='post'>{ARTICLE}<p>Second&nbsp; one<p>Third\n one</div><footer>Foot</footer>",
         f"{ARTICLE[3:-4]}\n\nSecond one\n\nThird one"),
        (f"<article><h1>Title</h1><section>{ARTICLE}</section><section><p>End.</section><div id='comments'><p>Nice, really, very, nice</p></div></article>",
         f"Title\n\n{ARTICLE[3:-4]}\n\nEnd."),
        ("<div title='a > b'>kept</div", "kept"),
        (f"<div class='site has-sidebar'><article class='post category-social'>{ARTICLE}</article><div class='sidebar'>Side</div></div>",
         ARTICLE[3:-4]),
        (f"<form id='page'><div class='menu'>Menu</div><div class='widget'><article>{ARTICLE}</article></div></form>", ARTICLE[3:-4]),
        (f"<form><div class='text'>{ARTICLE}</div><div class='site-footer'>Foot</div></form>", ARTICLE[3:-4]),
        (f"<main><article>{ARTICLE}</article><div id='comments'><article>{ARTICLE * 3}</article></div></main>", ARTICLE[3:-4]),
        (f"<article>{ARTICLE}<figure><pre>x = 1</pre><figcaption>Code</figcaption></figure><p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math>.</article>",
         f"{ARTICLE[3:-4]}\n\nx = 1\n\nCode\n\nSo a=2."),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


def test_main_text_keeps_rows_and_bears_deep_pages(spark):
    deep = "<div>" * 20_000 + "core" + "</div>" * 20_000
    pages = spark.createDataFrame(
        [(1, "u", None), (1, "u", None), (None, None, "<p>x</p>"), (2, "v", deep)], "page_id long, url string, html string"
    ).selectExpr("*", "'t' as text")
    rows = extract_main_text(pages).collect()
    assert sorted((r["text"], r["n_chars"]) for r in rows) == [("", 0), ("", 0), ("core", 4), ("x", 1)]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_pieces_equal_the_library_and_decode_exactly(make_docs, odd_rows):
    code = "def f(x):\n\treturn  {'a': x}   # done\r\n"
    rows = odd_rows + [(30, code * 3, "a"), (31, "  lead and trail  ", "a"), (32, "mark ▁ inside", "a"), (33, sentence(9, 800), "a")]
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    encoded = decode_pieces(encode_texts(make_docs(rows), default_model(), run_chars=500, remembered=50), default_model())
    result = encoded.select("text", "pieces", "exact", "decoded", "source").collect()
    assert len(result) == len(rows)
    for r in result:
        text = r["text"] or ""
        assert r["pieces"] == library.encode(text)
        assert r["exact"] == (r["decoded"] == text) == ("▁" not in text)
    assert encode_texts(make_docs([]), default_model()).collect() == []
    assert os.path.basename(default_model()).endswith(".model")


def test_wrong_ids_are_not_exact():
    with open(default_model(), "rb") as f:
        model = PieceModel(f.read())
    text = "some plain words"
    [(ids, exact)] = encode_run(model, [text], {})
    assert exact and model.decode(ids) == text
    word = model.split(text)[1]
    [(_, exact)] = encode_run(model, [text], {word: tuple(ids[:1])})
    assert not exact


@pytest.mark.parametrize("name", ["sidebar-left", "onetrust-banner-sdk", "my-cookie-note"])
def test_parts_with_a_telling_word_in_their_name_are_left_out(name):
    prose = "A long sentence of the article, with commas, and more words than others have. " * 6
    other = "Some other text, which is long enough to pass for a part of the article, if only its name were unknown. " * 3
    page = f"<body><article><p>{prose}</p><div class='{name}'><p>{other}</p></div><p>{prose}</p></article></body>"
    assert main_text(page) == f"{prose.strip()}\n\n{prose.strip()}"
    # A wrapper whose name speaks of such a part still holds the article.
    assert main_text(page.replace("<article>", "<div class='has-sidebar'><article>")).startswith(prose.strip())
