"""The corpus pipeline: from raw documents to token ids for language-model training.

Each stage takes the session, the documents that the stage before kept, and the
folder of the corpus tables, and returns the documents it keeps. ``run`` writes
every result as Parquet to the shared checkpoint folder and hands the reread table
to the next stage, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.common import free_names, materialise, read_table
from shoplytics.llm.decontamination import drop_contaminated
from shoplytics.llm.ngram_join import drop_near_duplicates
from shoplytics.llm.pieces import default_model, encode_texts
from shoplytics.llm.quality import DiscriminantSettings, fit_quality, score_quality, with_statistics
from shoplytics.llm.secrets import mask_secrets
from shoplytics.session import ensure_checkpoint_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    settings = DiscriminantSettings()
    key = F.xxhash64("text").alias("text_key")
    statistics = materialise(with_statistics(docs, key))
    model = fit_quality(statistics, read_table(spark, sf_dir, "labels"), settings)
    rejected = score_quality(statistics, model, settings.threshold, "text_key").where("predicted = 0")
    bad_id, bad_key = free_names(docs, "bad_id", "bad_key")
    rejected = rejected.select(F.col("doc_id").alias(bad_id), F.col("text_key").alias(bad_key))
    same = F.col("doc_id").eqNullSafe(F.col(bad_id)) & (F.xxhash64("text") == F.col(bad_key))
    return docs.join(rejected, same, "left_anti")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that benchmark passages make up too much of."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    return mask_secrets(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return encode_texts(docs, default_model())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", mask_found_secrets),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of corpus tables."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
