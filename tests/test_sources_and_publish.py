"""Declared schemas, publishing and the Gold refresh."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shoplytics import jobs
from shoplytics.functions.dates import today
from shoplytics.session import checkpoint_root
from shoplytics.sources.schemas import USERS, USERS_SCHEMA
from shoplytics.sources.tables import SchemaMismatch, conform


def test_conform_rejects_missing_and_mistyped_columns(spark):
    good = spark.createDataFrame([], USERS_SCHEMA).withColumn("extra", F.lit(1))
    assert conform(good, USERS_SCHEMA, USERS).columns == [f.name for f in USERS_SCHEMA.fields]
    with pytest.raises(SchemaMismatch):
        conform(good.drop("email"), USERS_SCHEMA, USERS)
    with pytest.raises(SchemaMismatch):
        conform(good.withColumn("age", F.col("age").cast("string")), USERS_SCHEMA, USERS)
    widened = conform(good.withColumn("age", F.col("age").cast("int")), USERS_SCHEMA, USERS)
    assert dict(widened.dtypes)["age"] == "bigint"


def test_cluster_needs_a_shared_checkpoint_folder():
    def session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None)
        settings = {"spark.sql.warehouse.dir": "/warehouse"}
        return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)))

    assert checkpoint_root(session("local[4]")) == "/warehouse/_checkpoints"
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            checkpoint_root(session(master))


def test_reports_follow_their_reference_date(spark, data_root):
    location = os.path.join(data_root, "sf0.001")
    days = [
        {r["user_id"]: r["days_inactive"] for r in jobs.customer_metrics(spark, location, as_of).collect()}
        for as_of in (dt.date(2026, 1, 1), dt.date(2026, 1, 11), None)
    ]
    since = (today() - dt.date(2026, 1, 1)).days
    for user, first in days[0].items():
        assert first is None or (days[1][user], days[2][user]) == (first + 10, first + since)
