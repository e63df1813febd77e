"""Reading corpus tables and small column rules that the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A corpus table; only Spark opens the path, so any store that Spark reads will do."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame) -> DataFrame:
    """Write a result that is read more than once to the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write a large result as a Parquet table in the shared checkpoint folder and read it from there.

    It takes a fraction of the room of a checkpoint. The table stays until the folder is cleared.
    """
    return _written(df, _new_path(df.sparkSession))


def _new_path(spark: SparkSession) -> str:
    return f"{ensure_checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def stored_for_now(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``stored``, but the table is removed at the end of the block.

    Whatever is made from it must be written within the block.
    """
    spark = df.sparkSession
    path = _new_path(spark)
    try:
        yield _written(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each changed as far as needed so that ``df`` has no such column."""
    taken, free = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        free.append(name)
    return free


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, never takes part in training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Training rows (doc_id, text, label): labelled 0 or 1 and not held out.

    At most ``most`` labels are used, those with the smallest hash of their id. With
    that bound they can be sent to every task, and no text is shuffled.
    """
    marks = labels.select("doc_id", F.col(label).cast("double").alias("label")).where(F.col("label").isin(0, 1))
    sample = marks.where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")


def chunks(texts, max_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """Split a batch of texts into runs of UTF-8 strings of about ``max_bytes``.

    A NULL text counts as empty. A single longer text is a run of its own.
    """
    run: list[bytes] = []
    size = 0
    for text in texts:
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if run and size + len(data) > max_bytes:
            yield run
            run, size = [], 0
        run.append(data)
        size += len(data)
    if run:
        yield run


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def summed_counts(df: DataFrame, tally: Callable[[Iterator[pd.DataFrame], np.ndarray], None], size: int) -> np.ndarray:
    """Add up an array of ``size`` counters over all rows.

    ``tally`` adds a task's rows to its own array. The partial arrays are cut into
    small slices. Each slice is added up in one running array, so that no task holds more than one whole
    array, however many tasks there were before.
    """
    width = min(size, 1 << 10)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(size, dtype=np.int64)
        tally(batches, counts)
        starts = [at for at in range(0, size, width) if counts[at : at + width].any()]
        yield pd.DataFrame({"at": starts, "counts": [counts[at : at + width].tobytes() for at in starts]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch["at"], batch["counts"]):
                part = np.frombuffer(counts, np.int64)
                totals[at] = totals[at] + part if at in totals else part.copy()
        yield pd.DataFrame({"at": list(totals), "counts": [total.tobytes() for total in totals.values()]})

    schema = "at int, counts binary"
    total = np.zeros(size, dtype=np.int64)
    for row in df.mapInPandas(partial, schema).repartition("at").mapInPandas(add, schema).collect():
        part = np.frombuffer(row["counts"], np.int64)
        total[row["at"] : row["at"] + len(part)] = part
    return total


def sorted_groups(batches: Iterator[pd.DataFrame], by: str) -> Iterator[pd.DataFrame]:
    """Groups of equal ``by`` from batches that are sorted by it; holds one group and one batch."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        value = batch[by].to_numpy()
        cuts = [0, *(1 + np.flatnonzero(value[1:] != value[:-1])), len(batch)]
        if waiting and waiting[0][by].iloc[0] != value[0]:
            yield pd.concat(waiting)
            waiting = []
        for begin, end in zip(cuts, cuts[1:]):
            waiting.append(batch.iloc[begin:end])
            if end < len(batch):
                yield pd.concat(waiting) if len(waiting) > 1 else waiting[0]
                waiting = []
    if waiting:
        yield pd.concat(waiting)


def whole_groups(batches: Iterator[pd.DataFrame], by: str) -> Iterator[pd.DataFrame]:
    """Batches that are sorted by ``by``, cut so that no group is spread over two of them."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        value = batch[by].to_numpy()
        last = int(np.searchsorted(value, value[-1]))
        if last or (waiting and waiting[-1][by].iloc[-1] != value[0]):
            yield pd.concat([*waiting, batch.iloc[:last]])
            waiting = []
        waiting.append(batch.iloc[last:])
    if waiting:
        yield pd.concat(waiting)
