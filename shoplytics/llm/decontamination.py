"""Find documents that hold passages of benchmark items.

An item is cut into windows of consecutive words. A document can only hold a
window if it holds the window's rarest word, so this one word, the prefix of the
window in order of rarity, is what documents and windows are joined on. Where
the window would lie must then fit inside the document, and its words must match
exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.common import free_names, materialise, read_table
from shoplytics.llm.url_rules import ascii_lower

#: Words are runs of digits, lower-case letters and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class WindowSettings:
    """Words in a window, the share of hit words that makes a document contaminated, and a transfer limit.

    Up to ``broadcast_windows`` distinct windows are sent to every task; more
    are joined by a shuffle of the documents' words.
    """

    words: int = 13
    min_hit_percent: int = 5
    broadcast_windows: int = 200_000


def words_of(text: Column) -> Column:
    """Words of a text in lower case; none for NULL."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct windows of all items, each with the items it occurs in. A shorter item is one window."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        items.where(F.size("words") > 0)
        .select("item", "words", F.explode(starts).alias("start"))
        .select("item", F.slice("words", F.col("start"), F.lit(size)).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )


def _small(df: DataFrame, rows: int, limit: int) -> DataFrame:
    return F.broadcast(df) if rows <= limit else df


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, settings: WindowSettings = WindowSettings()) -> DataFrame:
    """Words of each text, those inside a benchmark window, and the items hit.

    A word that several windows cover counts once. A NULL or empty text has no
    words and is never contaminated; an item without words never occurs. Each
    input row gives one result row; rows equal in id and text get equal results.
    """
    windows = materialise(_windows(benchmark, settings.words))
    n_windows = windows.count()
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    texts = docs.select(F.col("doc_id"), key.alias("text_key"), words_of(F.col("text")).alias("words"))

    # The outer form of explode keeps Spark from splitting every text a second time to drop those without words.
    # Rarity over the whole corpus, counted for the words that occur in a window.
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = (
        texts.select(F.explode_outer("words").alias("word"))
        .join(_small(vocabulary, n_windows, settings.broadcast_windows), "word")
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    anchored = materialise(
        windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
        .join(counts, "word")
        .groupBy("window", "items")
        .agg(F.min(F.struct("n", "offset", "word")).alias("rarest"), F.count("*").alias("known"))
        # A window with a word that no document has occurs nowhere.
        .where(F.col("known") == F.size("window"))
        .select("window", "items", "rarest.offset", "rarest.word")
    )
    first = (F.col("at") - F.col("offset")).alias("first")
    if n_windows <= settings.broadcast_windows:
        placed = (
            texts.select("doc_id", "text_key", "words", F.posexplode_outer("words").alias("at", "word"))
            .join(F.broadcast(anchored), "word")
            .select("doc_id", "text_key", "words", first, "window", "items")
        )
    else:
        # The words travel one by one; only then are their texts brought back, once each.
        places = (
            texts.select("doc_id", "text_key", F.posexplode_outer("words").alias("at", "word"))
            .join(anchored, "word")
            .groupBy(F.col("doc_id").alias("place_id"), F.col("text_key").alias("place_key"))
            .agg(F.collect_set(F.struct(first, "window", "items")).alias("places"))
        )
        here = F.col("doc_id").eqNullSafe(F.col("place_id")) & (F.col("text_key") == F.col("place_key"))
        placed = texts.join(places, here).select("doc_id", "text_key", "words", F.inline("places"))
    length = F.size("window")
    hits = (
        placed.where((F.col("first") >= 0) & (F.col("first") + length <= F.size("words")))
        .where(F.slice("words", F.col("first") + 1, length) == F.col("window"))
        .select("doc_id", "text_key", "first", length.alias("length"), "items")
    )
    per_text = hits.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("first", "length")).alias("spans"), F.collect_set("items").alias("items")
    )
    positions = F.transform("spans", lambda s: F.sequence(s["first"], s["first"] + s["length"] - 1))
    found = per_text.select(
        F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"),
        F.size(F.array_distinct(F.flatten(positions))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    counted = texts.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words")).join(found, same, "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.select(
        "doc_id", "text_key", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= settings.min_hit_percent * F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, settings: WindowSettings = WindowSettings()) -> DataFrame:
    """The rows whose text is not contaminated, with all their columns."""
    hit_id, hit_key = free_names(docs, "hit_id", "hit_key")
    hits = benchmark_hits(docs, benchmark, settings).where("contaminated").select(
        F.col("doc_id").alias(hit_id), F.col("text_key").alias(hit_key)
    )
    same = F.col("doc_id").eqNullSafe(F.col(hit_id)) & (
        F.xxhash64("doc_id", F.coalesce("text", F.lit(""))) == F.col(hit_key)
    )
    return docs.join(hits, same, "left_anti")


def document_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Benchmark passages in every document."""
    hits = benchmark_hits(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
