"""Phrases whose words belong together, the best of each language, by best-first growth.

A phrase scores high if its words seldom occur without each other. Counting every
phrase of up to four words would cost far more than the few that are wanted, so phrases
grow word by word from pairs, the most promising first. A longer phrase can't be more frequent
than what it begins with, and that bounds its score from above. Growth ends when no phrase
left could reach the last place among the best of its language.

The corpus is stored once as hashes of its words. A pass over it counts the phrases that are
one word longer than those in turn, on either side: this gives both the phrases that begin
with them and whether one of them nearly always stands inside a longer one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplytics.llm.common import chunks, mix64, read_table, stored

#: Characters that no phrase crosses; all become a comma.
BORDERS = bytes.maketrans(b".;:!?\n\x0b\x0c\r", b",,,,,,,,,")
WORDS = ["w1", "w2", "w3", "w4"]
#: Word hashes that a task looks at in one go.
BLOCK = 1 << 20


@dataclass(frozen=True)
class PhraseSettings:
    """Least count of a phrase, phrases returned per language, and the sizes of the helpers.

    A phrase is dropped if a longer one holds at least ``inside_percent`` of its
    occurrences. ``turn`` phrases grow in the first pass over the corpus and twice as many in each
    further one, up to ``most_in_turn``; the others have to wait. Bitmaps of ``bits`` bits tell the tasks
    which words and pairs are frequent; they let some others pass, which only costs time.
    """

    min_count: int = 30
    best: int = 2000
    inside_percent: int = 80
    turn: int = 30_000
    most_in_turn: int = 1_000_000
    bits: int = 1 << 26


class _Codes(dict):
    """Hash of each word of a language, worked out once; 0 for a border."""

    def __init__(self, lang: str) -> None:
        super().__init__({b",": 0})
        self.lang = lang
        self.seed = xxhash.xxh3_64_intdigest(lang.encode())

    def __missing__(self, word: bytes) -> int:
        self[word] = code = xxhash.xxh3_64_intdigest(word, self.seed) or 1
        return code


def _encoded(docs: DataFrame, known_words: int = 200_000) -> DataFrame:
    """The corpus as packed arrays of word hashes, and the words behind the hashes.

    Rows with ``words`` hold up to 4 MB of texts of one language, with ``size`` hashes of which ``n`` are words.
    The other rows hold one ``word`` and its ``code`` each, possibly several times.
    """
    types = {"lang": pa.string(), "word": pa.string(), "code": pa.int64(), "n": pa.int64(), "size": pa.int64(), "words": pa.binary()}

    def rows(count: int, **columns) -> pa.RecordBatch:
        return pa.record_batch({name: pa.array(columns.get(name, [None] * count), kind) for name, kind in types.items()})

    def spelled(codes: _Codes) -> Iterator[pa.RecordBatch]:
        del codes[b","]
        while codes:
            some = [codes.popitem() for _ in range(min(len(codes), 50_000))]
            values = np.array([code for _, code in some], np.uint64).view(np.int64)
            yield rows(len(some), lang=[codes.lang] * len(some), word=[word.decode() for word, _ in some], code=values)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, _Codes] = {}
        # Only a small part of a batch at a time is held as Python objects.
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            for lang, texts in batch.to_pandas().groupby("lang")["text"]:
                codes = known.setdefault(lang, _Codes(lang))
                for run in chunks(texts, 4 << 20):
                    found = (b",".join(run) + b",").lower().translate(BORDERS).replace(b",", b" , ").split()
                    values = np.fromiter(map(codes.__getitem__, found), np.uint64, len(found))
                    packed = pa.compress(values.tobytes(), "zstd", asbytes=True)
                    yield rows(1, lang=[lang], n=[np.count_nonzero(values)], size=[len(values)], words=[packed])
            if sum(map(len, known.values())) > known_words:
                for codes in known.values():
                    yield from spelled(codes)
                known = {}
        for codes in known.values():
            yield from spelled(codes)

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").where("text is not null")
    return stored(texts.mapInArrow(encode, "lang string, word string, code long, n long, size long, words binary"))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a phrase from that of its beginning and its last word."""
    return mix64(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _hash(rows: pd.DataFrame, names: list[str]) -> np.ndarray:
    """Hash of the phrase that the named columns of each row hold."""
    code, *others = (rows[name].to_numpy(np.int64).view(np.uint64) for name in names)
    for word in others:
        code = _joined(code, word)
    return code


class Bitmap:
    """A set of hashes in a fixed room. It may hold some others, but never lacks one."""

    def __init__(self, hashes: np.ndarray, bits: int) -> None:
        self.mask = np.uint64(bits - 1)
        self.data = np.zeros(bits >> 3, dtype=np.uint8)
        places = hashes & self.mask
        bit = np.uint8(1) << (places & np.uint64(7)).astype(np.uint8)
        np.bitwise_or.at(self.data, (places >> np.uint64(3)).astype(np.int64), bit)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        places = hashes & self.mask
        found = self.data[(places >> np.uint64(3)).astype(np.int64)] >> (places & np.uint64(7)).astype(np.uint8)
        return (found & 1).astype(bool)


def _bitmap(phrases: DataFrame, names: list[str], bits: int) -> Bitmap:
    """Bitmap of any number of phrases; Spark puts it together in blocks of 64 bits."""

    @F.pandas_udf("long")
    def place(words: pd.DataFrame) -> pd.Series:
        return pd.Series((_hash(words, names) & np.uint64(bits - 1)).view(np.int64))

    placed = phrases.select(place(F.struct(*names)).alias("place"))
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    blocks = placed.groupBy(F.shiftright("place", 6).alias("block")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bitmap = Bitmap(np.zeros(0, np.uint64), bits)
    # Bit k of a little-endian block is bit k of its bytes.
    bitmap.data.view("<u8")[blocks["block"].to_numpy(np.int64)] = blocks["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def _counted(
    corpus: DataFrame, find: Callable[[np.ndarray], Iterator[tuple[int, np.ndarray]]], names: list[str], least: int
) -> DataFrame:
    """Count of every phrase that occurs at least ``least`` times, as ``f``.

    ``find`` gives the places in an array of word hashes where phrases of some length
    begin. Shorter phrases than there are ``names`` have zeros at the end.
    """

    def tally(words: np.ndarray) -> Iterator[pd.DataFrame]:
        for length, at in find(words):
            code = words[at]
            for k in range(1, length):
                code = _joined(code, words[at + k])
            _, first, n = np.unique(code, return_index=True, return_counts=True)
            for begin in range(0, len(n), 100_000):
                some = at[first[begin : begin + 100_000]]
                phrase = {w: words[some + k].view(np.int64) if k < length else 0 for k, w in enumerate(names)}
                yield pd.DataFrame(phrase | {"n": n[begin : begin + 100_000]})

    def tally_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            for packed, size in zip(batch["words"], batch["size"]):
                waiting.append(np.frombuffer(pa.decompress(packed, 8 * size, "zstd", asbytes=True), np.uint64))
                if sum(map(len, waiting)) >= BLOCK:
                    yield from tally(np.concatenate(waiting))
                    waiting = []
        if waiting:
            yield from tally(np.concatenate(waiting))

    counts = corpus.mapInPandas(tally_all, ", ".join(f"{w} long" for w in names) + ", n long")
    # The tasks have added up most repeats already; another hash table before the shuffle would only take memory.
    counts = counts.repartition(*names)
    return stored(counts.groupBy(*names).agg(F.sum("n").alias("f")).where(F.col("f") >= least))


def _score(a: str, l: str, r: str) -> Column:
    """Score of a phrase cut in two; the product may need more than 64 bits."""
    return F.expr(f"cast(2000000 as decimal(18,0)) * cast({a} as decimal(18,0)) div cast({l} + {r} as decimal(19,0))")


def _scored(phrases: DataFrame, *cuts: tuple[str, str]) -> DataFrame:
    """The phrases with their score at the worst cut, of equal ones the first, and with their bound.

    No phrase that begins with this one scores more than ``bound``: it is no more frequent,
    and what follows its first word occurs at least as often as it does.
    """
    options = [
        F.struct(_score("f", l, r).alias("score"), F.lit(k).alias("k"), F.expr(l).alias("l"), F.expr(r).alias("r"))
        for k, (l, r) in enumerate(cuts)
    ]
    cut = phrases.withColumns({"cut": F.array_min(F.array(*options)), "bound": _score("f", "f1", "f")})
    return cut.select("lang", *WORDS, "f", "cut.score", "cut.l", "cut.r", "bound", *(c for c in ("f123", "f234") if c in cut.columns))


def _pair(pairs: DataFrame, first: int) -> DataFrame:
    """The pairs as the words at ``first`` and after it in a phrase, with the counts of both and of the pair."""
    i, k = first, first + 1
    renamed = {"w1": f"w{i}", "w2": f"w{k}", "f1": f"f{i}", "f2": f"f{k}", "f12": f"f{i}{k}"}
    return pairs.select(*(F.col(old).alias(new) for old, new in renamed.items()), *(["lang"] if first == 1 else []))


def _first_of_each(phrases: DataFrame, order: list[Column], most: int) -> DataFrame:
    """The first ``most`` phrases of each language, with their ``rank``; a large language is cut down in shares first."""
    shared = phrases.withColumn("share", F.pmod(F.xxhash64(*WORDS), F.lit(64)))
    for by in (["lang", "share"], ["lang"]):
        shared = shared.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long"))
        shared = shared.where(F.col("rank") <= most)
    return shared.drop("share")


def _reaches(worth: str, last: DataFrame, phrases: DataFrame) -> DataFrame:
    """The phrases that could be among the best of their language, judged by the column ``worth``."""
    # One row per language.
    placed = phrases.join(F.broadcast(last), "lang", "left")
    behind = (F.col(worth) < F.col("last_score")) | ((F.col(worth) == F.col("last_score")) & (F.col("f") < F.col("last_f")))
    return placed.where(~F.coalesce(behind, F.lit(False))).drop("last_score", "last_f")


def _grow(corpus: DataFrame, turn: pd.DataFrame, asked: pd.DataFrame, frequent, settings: PhraseSettings) -> DataFrame:
    """Counts of all phrases that are one word longer than those in ``turn``, on either side, and of those ``asked`` for."""
    bits = 1 << 24
    two, three = turn[turn["w3"] == 0], turn[turn["w3"] != 0]
    sets = Bitmap(_hash(two, WORDS[:2]), bits), Bitmap(_hash(three, WORDS[:3]), bits), Bitmap(_hash(asked, WORDS[:3]), bits)
    shared = corpus.sparkSession.sparkContext.broadcast(sets)

    def find(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        two, three, asked = shared.value
        pair = _joined(words[:-1], words[1:])
        known = (words[:-1] != 0) & (words[1:] != 0) & frequent.value.holds(pair)
        begins = np.flatnonzero(known[:-1] & known[1:])
        triple = _joined(pair[begins], words[begins + 2])
        yield 3, begins[two.holds(pair[begins]) | two.holds(pair[begins + 1]) | asked.holds(triple)]
        grows = np.zeros(len(words), dtype=bool)
        grows[begins[three.holds(triple)]] = True
        inside = np.zeros(len(words), dtype=bool)
        inside[begins] = True
        yield 4, np.flatnonzero(inside[:-1] & inside[1:] & (grows[:-1] | grows[1:]))

    return _counted(corpus, find, WORDS, settings.min_count)


def best_phrases(docs: DataFrame, settings: PhraseSettings = PhraseSettings()) -> DataFrame:
    """The best phrases of two to four words of each language, ranked.

    With ``a`` occurrences of a phrase, and ``l`` and ``r`` of the parts before and after a cut, its score is
    ``2000000 * a / (l + r)``, rounded down, at its worst cut. ``n`` counts the words of
    the language. A NULL language counts as ``und``; NULL and empty texts have no words. Rows that repeat
    count each time. Only ``text`` and ``lang`` are read. An empty table has no phrases.
    """
    spark, least = docs.sparkSession, settings.min_count
    encoded = _encoded(docs)
    corpus = encoded.where("words is not null").select("words", "size")
    spellings = encoded.where("word is not null").select("lang", "word", F.col("code").alias("w1"))

    words = _counted(corpus, lambda w: [(1, np.flatnonzero(w))], ["w1"], least)
    frequent_words = spark.sparkContext.broadcast(_bitmap(words, ["w1"], settings.bits))
    words = stored(words.join(spellings, "w1").groupBy("w1").agg(F.first("lang").alias("lang"), F.first("f").alias("f1")))

    def frequent_pairs(w: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        known = (w != 0) & frequent_words.value.holds(w)
        yield 2, np.flatnonzero(known[:-1] & known[1:])

    second = words.select(F.col("w1").alias("w2"), F.col("f1").alias("f2"))
    pairs = stored(_counted(corpus, frequent_pairs, WORDS[:2], least).withColumnRenamed("f", "f12").join(words, "w1").join(second, "w2"))
    frequent = spark.sparkContext.broadcast(_bitmap(pairs, WORDS[:2], settings.bits))
    none = F.lit(0).cast("long")
    twos = stored(_scored(pairs.withColumns({"w3": none, "w4": none, "f": F.col("f12")}), ("f1", "f2")))

    grown = spark.createDataFrame([], "w1 long, w2 long, w3 long, w4 long, f long")
    done = grown.drop("f")
    size = settings.turn
    while True:
        triples = grown.where("w4 = 0")
        threes = _scored(triples.join(_pair(pairs, 1), WORDS[:2]).join(_pair(pairs, 2).drop("f2"), ["w2", "w3"]), ("f1", "f23"), ("f12", "f3"))
        begin = triples.select(*WORDS[:3], F.col("f").alias("f123"))
        end = begin.toDF(*WORDS[1:], "f234")
        fours = grown.where("w4 <> 0").join(_pair(pairs, 1), WORDS[:2]).join(_pair(pairs, 3), WORDS[2:])
        fours = fours.join(begin, WORDS[:3], "left").join(end, WORDS[1:], "left")
        # While the count of a part isn't known, the phrase's own count stands for it, and the score is a bound.
        fours = stored(_scored(fours, ("f1", "coalesce(f234, f)"), ("f12", "f34"), ("coalesce(f123, f)", "f4")))
        growing = stored(twos.union(threes))

        # A phrase that has grown shows whether a longer one holds most of its occurrences.
        parts = [("w1", "w2", "if(w4 = 0, 0L, w3)"), ("w2", "w3", "w4")]
        parts = F.array(*(F.struct(*(F.expr(w).alias(name) for w, name in zip(part, WORDS))) for part in parts))
        longer = grown.select("f", F.explode(parts).alias("p"))
        longer = longer.groupBy("p.w1", "p.w2", "p.w3").agg(F.max("f").alias("longer"))
        alone = F.col("longer").isNull() | (100 * F.col("longer") < settings.inside_percent * F.col("f"))
        settled = growing.join(done, WORDS, "left_semi").join(longer, WORDS[:3], "left").where(alone).drop("longer")
        settled = stored(settled.unionByName(fours.where("f123 is not null and f234 is not null").drop("f123", "f234")))
        last = _first_of_each(settled, [F.desc("score"), F.desc("f")], settings.best).where(F.col("rank") == settings.best)
        last = stored(last.select("lang", F.col("score").alias("last_score"), F.col("f").alias("last_f")))

        waiting = _reaches("bound", last, growing.join(done, WORDS, "left_anti"))
        turn = stored(waiting.orderBy(F.desc("bound"), F.desc("f"), *WORDS).select(*WORDS).limit(size))
        open_fours = _reaches("score", last, fours)
        asked = open_fours.where("f123 is null").select(*WORDS[:3]).union(open_fours.where("f234 is null").select(*WORDS[1:]))
        turns, asked = turn.toPandas(), asked.distinct().limit(settings.most_in_turn).toPandas()
        if not len(turns) and not len(asked):
            break
        grown = stored(grown.union(_grow(corpus, turns, asked, frequent, settings)).distinct())
        done = stored(done.union(turn))
        size = min(2 * size, settings.most_in_turn)

    totals = encoded.where("words is not null").groupBy("lang").agg(F.sum("n").alias("n"))
    return _spelled(_reaches("score", last, settled), spellings, settings).join(totals, "lang").select(
        "lang", "rank", "phrase", F.col("f").alias("a"), "l", "r", "n", "score"
    )


def _spelled(phrases: DataFrame, spellings: DataFrame, settings: PhraseSettings) -> DataFrame:
    """The best phrases as text; of equal ones, the first in the order of their bytes."""
    parts = phrases.select(*WORDS, F.posexplode(F.array(*WORDS)).alias("k", "code")).where("code <> 0")
    known = spellings.select(F.col("w1").alias("code"), "word").join(parts.select("code").distinct(), "code", "left_semi").distinct()
    texts = parts.join(known, "code").groupBy(*WORDS).agg(F.sort_array(F.collect_list(F.struct("k", "word"))).alias("parts"))
    texts = texts.select(*WORDS, F.array_join(F.transform("parts", lambda p: p["word"]), " ").alias("phrase"))
    return _first_of_each(phrases.join(texts, WORDS), [F.desc("score"), F.desc("f"), F.col("phrase")], settings.best)


def corpus_phrases(spark: SparkSession, location: str) -> DataFrame:
    """The best phrases of every language in the documents."""
    return best_phrases(read_table(spark, location, "documents"))
