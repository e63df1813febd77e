"""Remove long strings that occur earlier in the corpus, byte by byte.

A string of 100 bytes is removed where it also starts earlier, in a document with
a smaller id or further up in the same one; the first copy stays. Suffixes can
only match that far if they agree on an anchor, the smallest of the short strings
inside, so the text is cut into segments of string starts that share an anchor,
and segments meet by anchor.

Segments that are equal as a whole settle at once. The others, at the edges of
copied passages, are put into suffix order: runs whose neighbours share 100 bytes
hold equal strings, and a smaller position before or after a suffix in its run is
an earlier match.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.common import chunks, mix64, read_table, sorted_groups, stored, summed_counts
from shoplytics.llm.suffixes import covered, earlier_matches, suffix_order

PIECE = 1 << 20
BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64))
FACTOR = 0x9E3779B97F4A7C15
DOCUMENT = ["doc", "version"]


def pack(version: np.ndarray, first: np.ndarray, last: np.ndarray, settled: np.ndarray) -> np.ndarray:
    """One number for where a segment lies in its document, in the same order; negative if settled.

    Segments are by far the most rows that are shuffled, and columns cost more there than bits.
    """
    place = version.astype(np.int64) << 48 | first.astype(np.int64) << 8 | (last - first)
    return np.where(settled, ~place, place)


def unpack(place: np.ndarray) -> dict[str, np.ndarray]:
    """The columns that went into ``pack``."""
    settled = place < 0
    place = np.where(settled, ~place, place)
    first = place >> 8 & (1 << 40) - 1
    return {"version": place >> 48, "first": first, "last": first + (place & 255), "settled": settled}


@dataclass(frozen=True)
class RepeatSettings:
    """Bytes of a repeated string and of an anchor, and counters that tell common anchors from others.

    Common anchors are avoided where a string has another, so that a passage in
    very many documents does not gather all the text around it in one place.
    """

    length: int = 100
    anchor: int = 24
    counters: int = 1 << 20


def _codes(data: np.ndarray, settings: RepeatSettings) -> np.ndarray:
    """Hash of the anchor-sized string from each byte on."""
    whole, width, done = BYTE_CODES[data], 1, None
    taken = 0
    for bit in range(settings.anchor.bit_length()):
        if settings.anchor >> bit & 1:
            done = whole if done is None else done[: len(whole) - taken] * np.uint64(FACTOR + 2 * bit) + whole[taken:]
            taken += width
        whole = whole[:-width] * np.uint64(FACTOR ^ (width << 1)) + whole[width:]
        width *= 2
    return mix64(done)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _segments(run: list[bytes], level: np.ndarray, settings: RepeatSettings) -> pd.DataFrame:
    """Segments of one run of texts: row of the text, first and last start, anchor and a hash of the bytes."""
    sizes = np.array([len(t) for t in run])
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(run), np.uint8)
    found = []
    # A longer text is cut into pieces that overlap by all but one byte of a string.
    for at in range(0, max(len(data) - settings.length + 1, 0), PIECE - settings.length + 1):
        piece = data[at : at + PIECE]
        codes = _codes(piece, settings)
        places = np.arange(len(codes), dtype=np.uint64)
        common = level[(codes % np.uint64(len(level))).astype(np.int64)]
        order = (common << np.uint64(60)) | (codes >> np.uint64(24) << np.uint64(20)) | places
        anchor = (_sliding_min(order, settings.length - settings.anchor + 1) & np.uint64(PIECE - 1)).astype(np.int64)
        row = np.searchsorted(begins, at + np.arange(len(anchor)), side="right") - 1
        inside = at + np.arange(len(anchor)) + settings.length <= begins[row] + sizes[row]
        new = np.ones(len(anchor), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(anchor)) - 1
        first, last = first[inside[first]], last[inside[first]]
        if not len(first):
            continue
        powers = _powers(len(piece) + 1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_CODES[piece] * powers[:-1])])
        # Bring the hash of every segment to the same power, as if it ended the piece.
        bytes_hash = (sums[last + settings.length] - sums[first]) * powers[len(piece) - first]
        where = (anchor[first] - first + 256 * (last - first)).astype(np.uint64)
        found.append(
            pd.DataFrame(
                {
                    "row": row[first], "first": at + first - begins[row[first]], "last": at + last - begins[row[first]],
                    "anchor": codes[anchor[first]].view(np.int64),
                    "content": mix64(mix64(bytes_hash * _powers(PIECE + 2)[PIECE - len(piece)]) + where).view(np.int64),
                }
            )
        )
    return pd.concat(found) if found else pd.DataFrame()


_POWERS = np.ones(1, dtype=np.uint64)


def _powers(n: int) -> np.ndarray:
    """Powers of the hash factor, kept for the next call."""
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, PIECE + 2), FACTOR, dtype=np.uint64)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
    return _POWERS[:n]


def _anchored(docs: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Segments of all texts; of those that are equal within a batch, all but the first come as settled."""

    def tally(batches: Iterator[pd.DataFrame], counts: np.ndarray) -> None:
        for batch in batches:
            for run in chunks(batch["text"]):
                data = np.frombuffer(b"".join(run), np.uint8)
                for at in range(0, len(data), PIECE):
                    piece = data[at : at + PIECE]
                    if len(piece) > settings.anchor:
                        codes = _codes(piece, settings)
                        counts += np.bincount((codes % np.uint64(len(counts))).astype(np.int64), minlength=len(counts))

    counts = summed_counts(docs.select("text"), tally, settings.counters)
    level = np.clip(np.log2(np.maximum(counts / max(counts.mean(), 1.0), 1.0)) - 2, 0, 15).astype(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(level)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at, parts = 0, []
            for run in chunks(batch["text"]):
                part = _segments(run, shared.value, settings)
                if len(part):
                    parts.append(part.assign(row=part["row"] + at))
                at += len(run)
            if not parts:
                continue
            found = pd.concat(parts)
            for column in DOCUMENT:
                found[column] = batch[column].to_numpy()[found["row"]]
            found = found.sort_values(["anchor", "content", "doc", "version", "first"])
            same = (found["anchor"].diff() == 0) & (found["content"].diff() == 0)
            found["place"] = pack(*(found[c].to_numpy() for c in ("version", "first", "last")), same.to_numpy())
            # Settled segments need not meet the others, so they are dealt out evenly.
            spread = mix64((found["doc"].to_numpy() ^ (found["first"].to_numpy() << 40)).view(np.uint64)).view(np.int64)
            found["anchor"] = np.where(same, spread, found["anchor"])
            yield found[["doc", "place", "anchor", "content"]]

    return docs.mapInPandas(cut, "doc long, place long, anchor long, content long")


def _met(segments: DataFrame) -> DataFrame:
    """Segments that equal an earlier one (``open`` false), and those that only share an anchor with others."""

    def settle(found: pd.DataFrame) -> pd.DataFrame:
        anchor, content = found["anchor"].to_numpy(), found["content"].to_numpy()
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new = new_anchor | np.append(True, content[1:] != content[:-1])
        group = np.cumsum(new_anchor) - 1
        several = np.bincount(group, weights=new)[group] > 1
        parts = unpack(found["place"].to_numpy())
        later = ~new | parts.pop("settled")
        keep = later | several
        return found.assign(open=~later, **parts)[keep][[*DOCUMENT, "first", "last", "anchor", "open"]]

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            anchor = batch["anchor"].to_numpy()
            begin = int(np.searchsorted(anchor, anchor[-1]))
            if begin or (waiting and waiting[-1]["anchor"].iloc[-1] != anchor[0]):
                yield settle(pd.concat([*waiting, batch.iloc[:begin]]))
                waiting = []
            waiting.append(batch.iloc[begin:])
        if waiting:
            yield settle(pd.concat(waiting))

    ordered = segments.repartition("anchor").sortWithinPartitions("anchor", "content", "doc", "place")
    return ordered.mapInPandas(meet, "doc long, version short, first int, last int, anchor long, open boolean")


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, where a substring of ``length`` bytes starts that also starts further up.

    No match crosses from one string to the next.
    """
    sizes = np.array([len(s) for s in strings])
    data = np.frombuffer(b"".join(strings) + bytes(8), np.uint8).astype(np.uint64)
    n = len(data) - 8
    to_end = np.repeat(np.cumsum(sizes), sizes) - np.arange(n)
    symbols = np.zeros(n, dtype=np.uint64)
    for k in range(8):
        symbols |= data[k : n + k] << np.uint64(56 - 8 * k)
    order, levels = suffix_order(symbols, depth=length, width=8)
    # Suffixes that are too short to match may agree with others only beyond the end of their string.
    order = order[to_end[order] >= length]
    # Two overlapping strings of a power of two times eight bytes cover the wanted length.
    k = min(len(levels) - 1, (length // 8).bit_length() - 1)
    rank, rest = levels[k], length - (8 << k)
    left, right = order[:-1], order[1:]
    same = np.append(False, (rank[left] == rank[right]) & (rank[left + rest] == rank[right + rest]))[: len(order)]
    found = earlier_matches(order, same)
    ends = np.cumsum(sizes)
    parts = np.split(found, np.searchsorted(found, ends[:-1]))
    return [part - begin for part, begin in zip(parts, ends - sizes)]


def _edges(docs: DataFrame, met: DataFrame, settings: RepeatSettings, run_bytes: int = 1 << 19) -> DataFrame:
    """Spans of repeated strings in segments that equal no other one as a whole."""
    places = met.where("open").groupBy(*DOCUMENT).agg(F.collect_list(F.struct("anchor", "first", "last")).alias("places"))

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, version, text, found in zip(batch["doc"], batch["version"], batch["text"], batch["places"]):
                data = text.encode("utf-8", "surrogatepass")
                rows += [
                    (p["anchor"], doc, version, p["first"], data[p["first"] : p["last"] + settings.length]) for p in found
                ]
            yield pd.DataFrame(rows, columns=["anchor", *DOCUMENT, "first", "bytes"])

    def order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        size = 0
        for group in itertools.chain(sorted_groups(batches, "anchor"), [None]):
            if waiting and (group is None or size >= run_bytes):
                found = pd.concat(waiting)
                starts = repeated_starts(list(found["bytes"]), settings.length)
                hit = np.array([len(s) for s in starts])
                at = np.concatenate(starts) + np.repeat(found["first"].to_numpy(), hit)
                spans = pd.DataFrame({c: np.repeat(found[c].to_numpy(), hit) for c in DOCUMENT} | {"first": at, "last": at})
                gap = (spans["first"].diff() != 1) | (spans["doc"].diff() != 0) | (spans["version"].diff() != 0)
                yield spans.groupby(gap.cumsum()).agg({"doc": "first", "version": "first", "first": "first", "last": "last"})
                waiting, size = [], 0
            if group is not None and len(group) > 1:
                waiting.append(group)
                size += int(group["bytes"].str.len().sum())

    copied = docs.join(places, DOCUMENT).mapInPandas(copy, "anchor long, doc long, version short, first int, bytes binary")
    ordered = copied.repartition("anchor").sortWithinPartitions("anchor", *DOCUMENT, "first")
    return ordered.mapInPandas(order, "doc long, version short, first int, last int")


def remove_repeats(docs: DataFrame, settings: RepeatSettings = RepeatSettings()) -> DataFrame:
    """Remove from every whole text the bytes of strings that start earlier in the corpus.

    Adds ``kept``, the bytes that are left, with ``n_bytes``, ``n_removed`` and
    ``n_spans`` for the removed runs. They are bytes because a run may begin inside
    a character. A NULL text is empty. Documents are in the order of ``doc_id``. Rows without an id, and
    rows that share an id but not the text, come first, in an arbitrary but fixed order; equal ones
    count as one document. Each input row gives one result row; only ``doc_id`` and ``text`` are read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.xxhash64("doc_id", text)
    shared = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(key).alias("low"), F.max(key).alias("high"))
    shared = stored(shared.where("low <> high").select("doc_id", F.lit(True).alias("shared")))
    texts = docs.select("doc_id", text.alias("text"))
    texts = texts.withColumn("shared", F.lit(False)) if shared.isEmpty() else texts.join(shared, "doc_id", "left")
    # Such rows are told apart by a hash of 62 + 15 bits; it is smaller than any id in use.
    odd = F.col("doc_id").isNull() | F.coalesce("shared", F.lit(False))
    hashed = F.xxhash64("doc_id", "text").bitwiseAND((1 << 62) - 1) - F.lit(2**62) - F.lit(2**62)
    texts = texts.select(
        "doc_id", F.when(odd, hashed).otherwise(F.col("doc_id").cast("long")).alias("doc"),
        F.pmod(F.xxhash64("text"), F.lit(1 << 15)).cast("short").alias("version"), "text",
    )
    unique = texts.select(*DOCUMENT, "text")
    met = stored(_met(_anchored(unique, settings)))
    spans = met.where("not open").select(*DOCUMENT, "first", "last").union(_edges(unique, met, settings))
    per_document = spans.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for t, found in zip(text, spans):
            data = np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8)
            out = np.zeros(len(data), dtype=bool)
            if found is not None:
                first = np.array([s["first"] for s in found])
                last = np.array([s["last"] for s in found])
                out = covered(first, last - first + settings.length, len(data))
            begins = int(np.count_nonzero(out[1:] & ~out[:-1]) + (len(out) > 0 and out[0]))
            rows.append((len(data), int(out.sum()), begins, data[~out].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(per_document, DOCUMENT, "left").select("doc_id", cut("text", "spans").alias("c")).select("doc_id", "c.*")


def document_repeats(spark: SparkSession, location: str) -> DataFrame:
    """What repeats of earlier text every document loses, and a digest of what it keeps."""
    kept = remove_repeats(read_table(spark, location, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
