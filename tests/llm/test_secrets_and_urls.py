"""Secret spans against Python's own patterns, their owners, and URL verdicts."""

from __future__ import annotations

import hashlib
import os
import re

from conftest import sentence
from pyspark.sql import functions as F

from shoplytics.llm.secrets import mask_secrets, scan_secrets
from shoplytics.llm.url_rules import MiningSettings, judge_urls

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# All credentials below are made up for these tests.
LIVE = hashlib.sha1(b"made up").hexdigest()
COPIED = "Ab3" * 9
ALONE = "Zk9" * 8


def plain_spans(text):
    text = text or ""
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def secret_rows(odd_rows):
    return odd_rows + [
        (40, f'é😀 token = "{LIVE}" and PASSWORD:hunter22', "a"),
        (41, "token: token: abcdefgh secret=abc api_key='x1y2z3'", "a"),
        (42, f"AKIA{'Q7' * 8} AKIASHORT {LIVE[:23]}", "b"),
        *((50 + k, f"example {COPIED} in the manual", f"owner{k}") for k in range(5)),
        (60, f"only here {ALONE} stands", "a"),
        (61, sentence(4, 200), "a"),
    ]


def test_base_spans_equal_plain_patterns(make_docs, odd_rows):
    rows = secret_rows(odd_rows)
    result = scan_secrets(make_docs(rows)).collect()
    found = [(r["doc_id"], [(s["kind"], s["start"], s["end"]) for s in r["base"]]) for r in result]
    assert sorted(map(repr, found)) == sorted(repr((i, plain_spans(text))) for i, text, _ in rows)
    by_id = {r["doc_id"]: r for r in result}
    assert [s["value"] for s in by_id[60]["spans"]] == [ALONE] and by_id[60]["n_live"] == 1
    assert by_id[50]["spans"] == [] and by_id[50]["n_copied"] == 1 and by_id[50]["most_repositories"] == 5
    assert scan_secrets(make_docs([])).collect() == []


def test_masking_replaces_only_secrets(make_docs, odd_rows):
    docs = make_docs(secret_rows(odd_rows))
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    text = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert text[40] == 'é😀 [secret]" and [secret]'
    assert text[60] == "only here [secret] stands"
    assert text[50] == f"example {COPIED} in the manual" and text[61] == sentence(4, 200) and text[1] is None


def test_addresses_and_identifiers_are_no_secrets(make_docs):
    clean = [
        "see https://example.org/2024/01/some-long-title-of-a-post and /en-US/docs/Web/API/WebGL2RenderingContext",
        "video https://example.org/watch/v/dQw4w9WgXcQ",
        "run 550e8400-e29b-41d4-a716-446655440000 of convertUtf8ToUtf16LittleEndian with MAX_RETRY_COUNT_V2_TOTAL",
    ]
    # A random key, made up for the test.
    rows = [(k, text, "a") for k, text in enumerate(clean)] + [(9, "key q7RtB2xLw9ZkP4mVn8Hs/3Yd here", "a")]
    text = {r["doc_id"]: r["text"] for r in mask_secrets(make_docs(rows)).collect()}
    assert text == {**dict(enumerate(clean)), 9: "key [secret] here"}


def test_url_list_and_mined_rules(spark):
    listed = {
        "http://Shop.com/a?x=1": ("shop.com", "/a", "com/", "allow"),
        "https://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/1#t": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "ftp://a.b.net/fr/": ("a.b.net", "/fr/", "net/fr/", "block"),
        "http://notcom": ("notcom", "", None, "allow"),
        "http://com": ("com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = [*listed, *(f"http://site{k}.net/fr/casino/{k}" for k in range(40)), *(f"http://site{k}.com/news/{k}" for k in range(80))]
    urls += ["http://x.org/casino/9", "http://x.org/news/9", "http://x.org/casino/9"]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string").selectExpr("*", "'t' as tokens")
    rows = {r["page_id"]: r for r in judge_urls(pages, settings=MiningSettings(min_support=0.1)).collect()}
    assert len(rows) == len(urls)
    for k, url in enumerate(urls[: len(listed)]):
        assert tuple(rows[k][c] for c in ("host", "path", "rule", "verdict")) == listed[url]
    assert [rows[len(urls) - k]["verdict"] for k in (3, 2, 1)] == ["block", "allow", "block"]
    assert judge_urls(pages.limit(0)).collect() == []


def test_rules_mined_from_labels_block_unwanted_sites(spark, data_root):
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "url_labels.parquet"))
    held_out = F.crc32(F.col("page_id").cast("string").cast("binary")) % 5 == 0
    judged = judge_urls(labels.where(held_out), rules=(), labelled=labels.where(~held_out))
    counts = judged.join(labels, "page_id").where("blocked is not null").groupBy("verdict", "blocked").count().collect()
    n = {(r["verdict"], r["blocked"]): r["count"] for r in counts}
    # Many unwanted sites have no telling word in their address, and some labels are wrong.
    assert n["block", 1] > 0.85 * (n["block", 1] + n["block", 0]) and n["block", 1] > 200
    pages = spark.createDataFrame([(1, "http://a.org/casino/1"), (2, "http://a.org/news/1")], "page_id long, url string")
    none = judge_urls(pages, labelled=labels.limit(0))
    assert [r["verdict"] for r in none.collect()] == ["allow", "allow"] and none.columns == judged.columns
