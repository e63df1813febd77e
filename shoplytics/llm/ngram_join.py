"""Near-duplicate documents by an exact similarity join on word n-grams.

Two sets can only reach the threshold if they share one of their first few
n-grams in an order that all documents agree on; with common n-grams last, few
unrelated documents meet. Documents with equal sets are one class, and classes
that meet go through three steps, each cheaper than the next would be: the sizes
must be close, the bits in which two hashed bitmaps differ bound the overlap from
above, and only then are the sorted arrays intersected. A large set has a second, wider
bitmap, since it fills the first one so far that any two of them look alike.

Large groups of near copies are not compared pair by pair. Every class is first
compared with one hub for each n-gram it shares, which links such groups up. Only
classes still in different components are then compared with each other, in tiles
of one shared n-gram and one band of sizes. A pair that shares many n-grams would come
out of as many tiles, so each tile leaves out the pairs that are known to share a lower one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.common import free_names, materialise, mix64, read_table, stored_for_now, summed_counts, whole_groups
from shoplytics.operators.graph import bipartite_components


#: Fills up lists of n-grams; no n-gram is higher.
NO_TOKEN = (1 << 63) - 1


@dataclass(frozen=True)
class JoinSettings:
    """Words in an n-gram, the least similarity in percent, and sizes of the helpers.

    ``counters`` is the size of the table that tells common n-grams from others. ``lowest``
    is how many of its shared n-grams a class takes along to tell in which tile a pair belongs.
    Groups of more than ``tile_rows`` classes are split into several tiles. Ids of up
    to ``broadcast_classes`` candidates are sent to every task to pick their texts; for
    more, the texts are shuffled.
    """

    words: int = 5
    percent: int = 80
    counters: int = 1 << 20
    bits: int = 1024
    lowest: int = 8
    tile_rows: int = 1000
    broadcast_classes: int = 200_000

    def band(self, size):
        """Number of the band of sizes; sizes that can be similar are in the same or the next band."""
        return F.floor(F.log(size) / math.log(100 / self.percent) + 1e-9)


def shingles_of(text: str | None, words: int) -> np.ndarray:
    """Hashes of the word n-grams of a whole text, in text order.

    A text with fewer words has one n-gram, all of it; one without words has none.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split() if isinstance(text, str) else []
    if not found:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    length = min(words, len(found))
    shingles = np.full(len(found) - length + 1, length, dtype=np.uint64)
    for k in range(length):
        shingles = shingles * np.uint64(0x100000001B3) + mix64(hashes[k : k + len(shingles)])
    return mix64(shingles)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of a whole text."""
    return np.unique(shingles_of(text, words))


def bitmap_of(shingles: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` places, a power of two, whether an odd number of n-grams fall on it.

    XOR of both halves gives the bitmap of half the width.
    """
    places = (shingles >> np.uint64(40)).astype(np.int64) % bits
    return np.packbits(np.bincount(places, minlength=bits) & 1)


def _signatures(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Set size, hash of the whole set, bitmap and prefix for every row, with doc_id and a hash of the text."""

    def tally(batches: Iterator[pd.DataFrame], counts: np.ndarray) -> None:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                found = np.concatenate([shingles_of(t, settings.words) for t in batch["text"].iloc[begin : begin + 1000]])
                np.add.at(counts, (found % np.uint64(len(counts))).astype(np.int64), 1)

    counts = summed_counts(docs.select("text"), tally, settings.counters)
    # N-grams that are no more common than the average counter come first, in the order of their hashes.
    level = np.minimum(2 * np.log2(np.maximum(counts / max(counts.mean(), 1.0), 1.0)), 63).astype(np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(level)

    def sign(text: str | None) -> tuple:
        shingles = shingle_set(text, settings.words)
        n = len(shingles)
        bits = bitmap_of(shingles, settings.bits)
        wide = bitmap_of(shingles, 1 << (n - 1).bit_length()).tobytes() if n > settings.bits else b""
        rank = shared.value[(shingles % np.uint64(settings.counters)).astype(np.int64)].astype(np.uint64) << np.uint64(58)
        order = np.argsort(rank | (shingles >> np.uint64(6)))
        prefix = shingles[order[: n - (settings.percent * n + 99) // 100 + 1 if n else 0]]
        whole = xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)
        return n, whole, bits.tobytes(), wide, prefix.view(np.int64)

    @F.pandas_udf("size long, class long, bits binary, wide binary, prefix array<long>")
    def signature(text: pd.Series) -> pd.DataFrame:
        signed = pd.DataFrame([sign(t) for t in text], columns=["size", "class", "bits", "wide", "prefix"])
        # Of equal sets in a batch, one prefix will do; a large group of copies then stays small.
        copy = signed["class"].duplicated()
        signed.loc[copy, "prefix"] = signed.loc[copy, "prefix"].map(lambda prefix: prefix[:0])
        return signed

    signed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), signature("text").alias("s"))
    return signed.select("doc_id", "text_key", "s.*")


def _with_hubs(signed: DataFrame) -> DataFrame:
    """(token, hub, class) for every prefix n-gram that several classes share; the hub is its smallest class."""

    def stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_token, last_hub, last_member = None, 0, 0
        for batch in batches:
            token, member = batch["token"].to_numpy(), batch["class"].to_numpy()
            if not len(token):
                continue
            new = np.ones(len(token), dtype=bool)
            new[1:] = token[1:] != token[:-1]
            hub = member[np.maximum.accumulate(np.where(new, np.arange(len(token)), 0))]
            if token[0] == last_token:
                hub[token == last_token] = last_hub
            # A class comes once for every batch of texts that held it.
            again = np.append(token[0] == last_token and member[0] == last_member, ~new[1:] & (member[1:] == member[:-1]))
            last_token, last_hub, last_member = token[-1], hub[-1], member[-1]
            far = (hub != member) & ~again
            yield pd.DataFrame({"token": token[far], "hub": hub[far], "class": member[far]})

    tokens = signed.select(F.explode("prefix").alias("token"), "class")
    ordered = tokens.repartition("token").sortWithinPartitions("token", "class")
    return ordered.mapInPandas(stars, "token long, hub long, class long")


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)


def _bitmaps(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint64).reshape(len(column), -1)


def shares_lower(a: np.ndarray, b: np.ndarray, token: np.ndarray) -> np.ndarray:
    """For each row of two tables of n-grams, whether both hold the same one below ``token``."""
    return ((a[:, :, None] == b[:, None, :]) & (a < token[:, None])[:, :, None]).any(axis=(1, 2))


def _possible(size_a, size_b, differing, percent: int):
    """Whether the largest overlap that the bitmaps allow reaches the threshold."""
    overlap = np.minimum((size_a + size_b - differing) // 2, np.minimum(size_a, size_b))
    return 100 * overlap >= percent * (size_a + size_b - overlap)


def differing_bits(a: bytes, b: bytes) -> int:
    """Number of places in which two bitmaps differ; the wider one is folded to the width of the other."""
    x, y = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(_differing(x, y))


def _bounded(pairs: DataFrame, classes: DataFrame, settings: JoinSettings) -> DataFrame:
    """The pairs (a, b) that sizes and bitmaps allow."""

    @F.pandas_udf("boolean")
    def possible(size_a: pd.Series, size_b: pd.Series, bits_a: pd.Series, bits_b: pd.Series) -> pd.Series:
        differing = np.fromiter(map(differing_bits, bits_a, bits_b), np.int64, len(bits_a))
        return pd.Series(_possible(size_a.to_numpy(), size_b.to_numpy(), differing, settings.percent))

    widest = F.when(F.length("wide") > 0, F.col("wide")).otherwise(F.col("bits"))
    side = lambda x: classes.select(F.col("class").alias(x), F.col("size").alias(f"size_{x}"), widest.alias(f"bits_{x}"))
    sized = pairs.join(side("a"), "a").join(side("b"), "b")
    close = 100 * F.least("size_a", "size_b") >= settings.percent * F.greatest("size_a", "size_b")
    return sized.where(close).where(possible("size_a", "size_b", "bits_a", "bits_b")).select("a", "b")


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """The pairs whose sorted arrays overlap enough."""

    @F.pandas_udf("binary")
    def shingles(text: pd.Series) -> pd.Series:
        return text.map(lambda t: shingle_set(t, settings.words).tobytes()) if len(text) else text

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        def similar(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= settings.percent * (len(x) + len(y) - both)

        return pd.Series([similar(x, y) for x, y in zip(a, b)], dtype=bool)

    needed = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    one_each = classes.join(needed, "class").select("class", F.col("doc_id").alias("one_id"), F.col("text_key").alias("one_key"))
    one_each = materialise(one_each)
    if one_each.count() <= settings.broadcast_classes:
        one_each = F.broadcast(one_each)
    same = F.col("doc_id").eqNullSafe(F.col("one_id")) & (F.xxhash64("text") == F.col("one_key"))
    sets = materialise(docs.join(one_each, same).select("class", shingles("text").alias("set")).dropDuplicates(["class"]))
    side = lambda x: sets.select(F.col("class").alias(x), F.col("set").alias(f"set_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(linked("set_a", "set_b")).select("a", "b")


def _components(links: DataFrame) -> DataFrame:
    """(class, component) for every class with a link."""
    ends = links.select(F.explode(F.array("a", "b")).alias("class"), F.col("a").alias("hub"))
    return bipartite_components(ends, "class", "hub")


def _remaining_pairs(stars: DataFrame, classes: DataFrame, labels: DataFrame, settings: JoinSettings) -> DataFrame:
    """Pairs of classes that share a prefix n-gram but no component, as far as their bitmaps allow them."""
    # A hub was compared with all others of its n-gram already.
    members = stars.select("token", "class")
    placed = members.join(labels, "class", "left").withColumn("component", F.coalesce("component", "class"))
    several = F.min("component") < F.max("component")
    open_tokens = placed.groupBy("token").agg(several.alias("several")).where("several").select("token")
    sized = placed.join(open_tokens, "token").join(classes.select("class", "size"), "class")
    band = settings.band(F.col("size"))
    banded = materialise(sized.withColumn("band", F.explode(F.array(band, band + 1))).withColumn("own", F.col("band") == band))
    tiles = banded.groupBy("token", "band").agg(F.count("*").alias("rows"), F.max("own").alias("own"), several.alias("several"))
    tiles = tiles.where("own and several").select(
        "token", "band", F.ceil(F.col("rows") / settings.tile_rows).alias("parts")
    )
    # A list of at most the length of a prefix for each class, filled up to an equal length.
    ascending = F.concat(F.array_sort(F.collect_list("token")), F.array_repeat(F.lit(NO_TOKEN), settings.lowest))
    lowest = banded.where("own").groupBy("class").agg(F.slice(ascending, 1, settings.lowest).alias("lowest"))
    part = F.pmod(F.xxhash64("class"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    tiled = (
        banded.join(tiles, ["token", "band"])
        .withColumn("part", part)
        .withColumn("other", other)
        .withColumn("tile", F.xxhash64("token", "band", F.least("part", "other"), F.greatest("part", "other")))
        # Classes of one part meet in the tile of that part alone.
        .withColumn("side", F.when(F.col("part") == F.col("other"), -1).otherwise(F.col("part")))
        # The bitmaps join last, so that only rows with a tile carry them.
        .join(classes.select("class", "bits", "wide").join(lowest, "class"), "class")
        .select("tile", "token", "own", "side", "class", "component", "size", "bits", "wide", "lowest")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tiles in whole_groups(batches, "tile"):
            tile, component = tiles["tile"].to_numpy(), tiles["component"].to_numpy()
            size, member, bits = tiles["size"].to_numpy(), tiles["class"].to_numpy(), _bitmaps(tiles["bits"])
            token, own, side = (tiles[c].to_numpy() for c in ("token", "own", "side"))
            wide, lowest = tiles["wide"].to_numpy(), np.stack(tiles["lowest"].to_numpy())
            # Each row meets the one at the same distance below it, as long as that is in its tile.
            left = np.arange(len(tiles))
            for distance in range(1, len(tiles)):
                left = left[left + distance < len(tiles)]
                left = left[tile[left] == tile[left + distance]]
                if not len(left):
                    break
                a = left[component[left] != component[left + distance]]
                # Two guests from the band below have met in their own band.
                a = a[(own[a] | own[a + distance]) & ((side[a] != side[a + distance]) | (side[a] < 0))]
                a = a[_possible(size[a], size[a + distance], 0, settings.percent)]
                a = a[_possible(size[a], size[a + distance], _differing(bits[a], bits[a + distance]), settings.percent)]
                large = np.minimum(size[a], size[a + distance]) > settings.bits
                if large.any():
                    b = a[large]
                    differing = np.fromiter(map(differing_bits, wide[b], wide[b + distance]), np.int64, len(b))
                    large[large] = ~_possible(size[b], size[b + distance], differing, settings.percent)
                    a = a[~large]
                for some in np.array_split(a, len(a) // 10_000 + 1):
                    some = some[~shares_lower(lowest[some], lowest[some + distance], token[some])]
                    ends = np.sort([member[some], member[some + distance]], axis=0)
                    yield pd.DataFrame({"a": ends[0], "b": ends[1]})

    ordered = tiled.repartition("tile").sortWithinPartitions("tile")
    return ordered.mapInPandas(compare, "a long, b long").distinct()


def _grouped(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """The rows of ``near_duplicates`` with a number for their group as ``component``, NULL for texts without words."""
    docs = docs.select("doc_id", "text")
    # The prefixes take more room than all else, and only the stars need them.
    with stored_for_now(_signatures(docs, settings)) as signatures:
        classes = materialise(
            signatures.where("size > 0")
            .groupBy("class")
            .agg(
                F.min(F.struct("doc_id", "text_key")).alias("first"),
                # The row that is picked for its text may be one without an id.
                F.min("doc_id").alias("smallest_id"),
                *(F.first(c).alias(c) for c in ("size", "bits", "wide")),
            )
            .select("class", "first.*", "smallest_id", "size", "bits", "wide")
        )
        stars = materialise(_with_hubs(signatures))
        signed = materialise(signatures.select("doc_id", "text_key", "size", "class"))
    tested = materialise(_bounded(stars.select(F.col("hub").alias("a"), F.col("class").alias("b")).distinct(), classes, settings))
    links = materialise(_verified(tested, classes, docs, settings))
    labels = _components(links)
    rest = materialise(_remaining_pairs(stars, classes, labels, settings).join(tested, ["a", "b"], "left_anti"))
    if not rest.isEmpty():
        labels = _components(links.union(_verified(rest, classes, docs, settings)))

    placed = classes.select("class", "smallest_id").join(labels, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = placed.groupBy("component").agg(F.min("smallest_id").alias("component_id"))
    named = placed.join(smallest, "component").select("class", "component", "component_id")
    return signed.select("doc_id", "text_key", F.col("size").alias("n_shingles"), "class").join(named, "class", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "component"
    )


def near_duplicates(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Component of every document under links of at least the given similarity.

    ``component_id`` is the smallest ``doc_id`` that links reach, NULL only if none of them has an id. A NULL or empty
    text has an empty set and no links. Each input row gives one result row, also
    where an id repeats; only ``doc_id`` and ``text`` are read.
    """
    return _grouped(docs, settings).drop("component")


def drop_near_duplicates(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Keep one row of each group of near duplicates, one with the smallest id, with all its columns.

    Texts without words are no duplicates of each other, but of rows that repeat
    such a text with its id one stays, too.
    """
    rows = _grouped(docs, settings).groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "n")).alias("first")
    grouped = rows.where("component is not null").groupBy("component").agg(first).select("first.doc_id", "first.text_key", "first.n")
    # Without words and id, nothing tells that two rows are the same document.
    others = rows.where("component is null").select("doc_id", "text_key", F.when(F.col("doc_id").isNull(), 1).otherwise(F.col("n")).alias("n"))
    kept_id, kept_key = free_names(docs, "kept_id", "kept_key")
    kept = materialise(grouped.union(others).toDF(kept_id, kept_key, "n"))
    same = F.col("doc_id").eqNullSafe(F.col(kept_id)) & (F.xxhash64("text") == F.col(kept_key))
    single, repeated = (docs.join(kept.where(n).drop("n"), same, "left_semi") for n in ("n = 1", "n > 1"))
    # Only rows that repeat are compared with each other.
    return single if kept.where("n > 1").isEmpty() else single.union(repeated.dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, location: str) -> DataFrame:
    """Set size and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, location, "documents")).select("doc_id", "n_shingles", "component_id")
