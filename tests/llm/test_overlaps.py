"""Near duplicates, benchmark passages and repeated strings against brute force."""

from __future__ import annotations

import itertools
import os
import re

import corpus_pipeline
import numpy as np
import pytest
from conftest import sentence

from shoplytics.llm.decontamination import WindowSettings, benchmark_hits, drop_contaminated
from shoplytics.llm.ngram_join import (
    JoinSettings,
    _possible,
    bitmap_of,
    differing_bits,
    drop_near_duplicates,
    near_duplicates,
    shares_lower,
)
from shoplytics.llm.repeated_text import RepeatSettings, remove_repeats


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def edited(text, *places):
    words = text.split()
    for place in places:
        words[place % len(words)] = f"new{place}"
    return " ".join(words)


def near_rows():
    base, other = sentence(1, 100), sentence(2, 80)
    rows = [(100 + k, edited(base, 7 * k, 11 * k + 3), "a") for k in range(14)]
    rows += [(200 + k, edited(other, *range(k, 3 * k, 2)), "b") for k in range(10)]
    rows += [(300, base.upper(), "a"), (301, base, "a"), (302, "tiny text here", "a"), (303, "Tiny  text\nhere", "a")]
    # A shared opening that makes up half of otherwise different texts.
    rows += [(400 + k, f"{sentence(3, 40)} {sentence(50 + k, 40)}", "c") for k in range(12)]
    # Long texts, of which two are near copies.
    rows += [(700 + k, sentence(300 + k, 2600), "d") for k in range(4)] + [(710, edited(sentence(300, 2600), *range(0, 900, 9)), "d")]
    return rows


def plain_components(rows):
    sets = {}
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    label = {i: i for i in sets}
    for a, b in itertools.combinations([i for i in sets if sets[i]], 2):
        both = len(sets[a] & sets[b])
        if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and label[a] != label[b]:
            old, new = sorted((label[a], label[b]), reverse=True)
            label = {i: new if x == old else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("settings", [JoinSettings(), JoinSettings(tile_rows=3, counters=64, broadcast_classes=0, lowest=2)])
def test_near_duplicates_equal_brute_force(make_docs, odd_rows, settings):
    rows = near_rows() + [r for r in odd_rows if r[0] is not None]
    result = near_duplicates(make_docs(rows), settings).collect()
    assert len(result) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in result} == plain_components(rows)


def test_one_of_each_group_stays(make_docs):
    docs = make_docs(near_rows())
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {c for _, c in plain_components(near_rows()).values()}
    assert near_duplicates(make_docs([])).collect() == []


def test_copies_without_an_id_stay_in_their_group(make_docs):
    text, near = sentence(1, 100), edited(sentence(1, 100), 50)
    for rows in ([(None, text), (7, text), (8, text)], [(None, text), (7, text), (8, near), (9, near)]):
        result = near_duplicates(make_docs([(i, t, "a") for i, t in rows])).collect()
        assert [r["component_id"] for r in result] == [7] * len(rows)


def test_one_row_of_repeated_ones_stays(make_docs):
    text, other = sentence(1, 100), sentence(2, 100)
    rows = [(7, text)] * 3 + [(8, edited(text, 50)), (9, ""), (9, ""), (None, ""), (None, ""), (None, other), (None, edited(other, 50))]
    kept = [(r["doc_id"], r["text"]) for r in drop_near_duplicates(make_docs([(i, t, "a") for i, t in rows])).collect()]
    assert sorted(map(repr, (k[0] for k in kept))) == ["7", "9", "None", "None", "None"]
    assert (7, text) in kept and kept.count((None, "")) == 2


@pytest.mark.parametrize("size", [900, 3000, 20_000])
def test_bitmaps_tell_unrelated_sets_apart(size):
    rng = np.random.default_rng(size)
    draw = lambda n: rng.integers(0, 1 << 64, n, dtype=np.uint64)
    width = lambda n: max(1024, 1 << (n - 1).bit_length())
    for other in (size, size * 5 // 4):
        first, second = draw(size), draw(other)
        differing = differing_bits(bitmap_of(first, width(size)).tobytes(), bitmap_of(second, width(other)).tobytes())
        assert not _possible(size, other, differing, 80)
        near = np.concatenate([first[: size * 9 // 10], second[: size // 10]])
        differing = differing_bits(bitmap_of(first, width(size)).tobytes(), bitmap_of(near, 2 * width(size)).tobytes())
        assert _possible(size, size, differing, 80)


def test_pairs_with_a_lower_shared_ngram_are_known():
    rng = np.random.default_rng(5)
    a, b = (np.sort(rng.integers(-9, 9, (200, 4)), axis=1) for _ in range(2))
    token = rng.integers(-9, 9, 200)
    expected = [any(x < t for x in {*first} & {*second}) for first, second, t in zip(a.tolist(), b.tolist(), token)]
    assert shares_lower(a, b, token).tolist() == expected
    assert 0 < sum(expected) < 200


def plain_hits(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        wanted = split(passage)
        for window in {tuple(wanted[k : k + 13]) for k in range(max(len(wanted) - 12, 1)) if wanted}:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("settings", [WindowSettings(), WindowSettings(broadcast_windows=0)])
def test_benchmark_hits_equal_brute_force(spark, make_docs, odd_rows, settings):
    items = [(1, sentence(70, 30)), (2, sentence(71, 13)), (3, "Short item"), (4, None), (5, "..."), (6, sentence(70, 30))]
    quoted = sentence(70, 30).replace(" ", ", ").title()
    rows = odd_rows + [
        (70, f"{sentence(5, 40)} {quoted} {sentence(6, 40)}", "a"),
        (71, f"{sentence(7, 900)} {' '.join(sentence(70, 30).split()[4:18])}", "a"),
        (72, "A short ITEM!", "a"),
        (73, " ".join(sentence(71, 13).split()[1:]), "a"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'w' as words")
    result = benchmark_hits(make_docs(rows), benchmark, settings).collect()
    found = [(r["doc_id"], (r["n_words"], r["n_hit"], r["items"], r["contaminated"])) for r in result]
    assert sorted(map(repr, found)) == sorted(repr((i, plain_hits(text, items))) for i, text, _ in rows)
    kept = drop_contaminated(make_docs(rows), benchmark, settings)
    assert {r["doc_id"] for r in kept.collect()} == {i for i, text, _ in rows if not plain_hits(text, items)[3]}
    assert benchmark_hits(make_docs(rows), benchmark.limit(0), settings).where("n_hit > 0").collect() == []


def plain_removal(rows, length):
    seen, result = set(), {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        out = bytearray(len(data))
        for k in range(len(data) - length + 1):
            string = data[k : k + length]
            if string in seen:
                out[k : k + length] = b"\1" * length
            seen.add(string)
        kept = bytes(b for b, gone in zip(data, out) if not gone)
        result[i] = (len(data), sum(out), len(re.findall(b"\1+", out)), kept)
    return result


def test_removed_repeats_equal_brute_force(make_docs, odd_rows):
    line = sentence(80, 40)
    rows = [r for r in odd_rows if r[0] not in (None, 5)] + near_rows()
    rows += [(500 + k, f"{sentence(90 + k, 20)}\n{line}\n{sentence(200 + k, 20)}", "a") for k in range(8)]
    rows += [(600, line * 3, "a"), (601, "é" * 300, "a"), (602, line[:100], "a"), (603, line[:99], "a")]
    result = remove_repeats(make_docs(rows)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in result} == plain_removal(rows, 100)


def test_strings_with_half_a_hash_in_common_stay(make_docs):
    # Around this phrase, the lower 32 bits of the content hashes of both strings are equal.
    rows = [(k, f"{k:038d}the phrase number 784345{k * 7919:038d}", "a") for k in (15684, 90490)]
    result = remove_repeats(make_docs(rows)).collect()
    assert [r["n_removed"] for r in result] == [0, 0]


def test_repeats_with_other_lengths_and_odd_ids(make_docs, odd_rows):
    rows = [(k, sentence(80, 30) + str(k), "a") for k in range(5)]
    result = remove_repeats(make_docs(rows), RepeatSettings(length=40, anchor=11, counters=128)).collect()
    assert {r["doc_id"]: r["n_removed"] for r in result} == {i: x[1] for i, x in plain_removal(rows, 40).items()}
    assert remove_repeats(make_docs(odd_rows)).count() == len(odd_rows)
    assert remove_repeats(make_docs([])).collect() == []


def test_rows_without_or_with_shared_ids_keep_their_own_text(make_docs):
    doubled = [(None, f"{sentence(k, 30)} {sentence(k, 30)}", "a") for k in range(1000, 1350)]
    single = [(None, sentence(k, 60), "a") for k in range(2000, 2350)]
    shared = [(7, sentence(k, 30), "a") for k in range(3000, 3400)]
    result = remove_repeats(make_docs(doubled + single + shared)).collect()
    lost = [plain_removal([(0, text, "a")], 100)[0][1] for _, text, _ in doubled]
    assert min(lost) > 0 and sorted(r["n_removed"] for r in result) == sorted(lost + [0] * 750)


HELPER_NAMES = "bad_id bad_key kept_id kept_key hit_id hit_key found_id found_key found_spans encoded text_key size class".split()


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda stage: stage[0])
def test_stages_keep_columns_of_any_name(spark, data_root, stage):
    location = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{location}/documents.parquet").selectExpr("*", *(f"'mine' as {name}" for name in HELPER_NAMES))
    result = stage[1](spark, docs, location)
    assert result.columns[: len(docs.columns)] == docs.columns
    assert result.where(" or ".join(f"{name} <> 'mine'" for name in HELPER_NAMES)).isEmpty() and not result.isEmpty()


def test_pipeline_stages_keep_columns_and_take_effect(spark, data_root):
    location = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{location}/documents.parquet")
    result = corpus_pipeline.run(spark, location)
    assert result.columns == [*docs.columns, "pieces", "exact"]
    assert 0 < result.count() < docs.count()
    assert result.where("not exact or size(pieces) = 0 and length(text) > 0").isEmpty()
    assert result.where(r"text rlike '[0-9a-f]{24,}'").isEmpty()
    components = near_duplicates(result)
    assert components.where("component_id <> doc_id").isEmpty()
