"""Churn and revenue forecasts against what really happened, and against simpler rules."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplytics.plans.outlook import churn_backtest, churn_propensity, customer_value_forecast, order_history, value_backtest
from shoplytics.sources.tables import read_raw

AS_OF = dt.date(2026, 1, 1)


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_raw(spark, os.path.join(data_root, "sf0.1"))


@pytest.fixture(scope="module")
def history(raw):
    return order_history(raw.orders, raw.items)


def test_churn_forecast_beats_recency(history):
    found = churn_backtest(history, AS_OF)
    assert found["model"] > found["recency"]
    assert abs(found["forecast"] - found["actual"]) < 0.05


def test_value_forecast_beats_last_year(history):
    found = value_backtest(history, AS_OF)
    assert found["model"] < found["same_as_last_year"]
    assert found["model_absolute"] < found["same_as_last_year_absolute"]


def test_all_buyers_get_a_forecast_and_later_orders_change_nothing(raw):
    later = raw.orders.where(F.col("created_at") < "2025-07-01")
    date = dt.date(2025, 7, 1)
    whole, cut = (churn_propensity(o, raw.items, date) for o in (raw.orders, later))
    assert whole.where("not churn_probability between 0 and 1 or days_inactive > 90").isEmpty()
    assert whole.agg(F.count("*"), F.round(F.sum("churn_probability"), 4)).first() == cut.agg(F.count("*"), F.round(F.sum("churn_probability"), 4)).first()
    values = customer_value_forecast(raw.orders, raw.items, AS_OF)
    assert values.count() == raw.orders.where(F.col("created_at") < "2026-01-01").where("user_id is not null").select("user_id").distinct().count()
    assert values.where("forecast_revenue is null or forecast_revenue < 0").isEmpty()
    assert churn_propensity(raw.orders.limit(0), raw.items, AS_OF).collect() == []
    assert customer_value_forecast(raw.orders.limit(0), raw.items, AS_OF).collect() == []
