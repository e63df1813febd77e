"""What buyers will probably do next: churn within 90 days, and revenue over the next twelve months.

Both models learn from earlier reference dates, for which the outcome is known, and are then
applied to the given one. Nothing after a reference date enters its features. Everything
the models know of a buyer is a handful of sums, so a buyer with a third of all orders is
no more work than others.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.dates import utc_date
from shoplytics.functions.rules import RETURNS_AND_CANCELLATIONS
from shoplytics.plans.model import item_totals_by_order
from shoplytics.session import ensure_checkpoint_dir

#: Days without an order after which a buyer counts as lost.
CHURN_DAYS = 90
YEAR = 365
FEATURES = ["recency", "recency_by_gap", "log_orders", "log_recent_orders", "log_year_orders", "log_revenue", "tenure"]


def order_history(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders of any status per buyer and UTC day, with their net revenue; copies of an order count once."""
    ensure_checkpoint_dir(orders.sparkSession)
    placed = orders.where("user_id is not null and created_at is not null").groupBy("order_id").agg(
        F.min("user_id").alias("user_id"), utc_date(F.min("created_at")).alias("day")
    )
    net = item_totals_by_order(items, RETURNS_AND_CANCELLATIONS).select("order_id", F.col("kept").cast("double").alias("net"))
    daily = placed.join(net, "order_id", "left").groupBy("user_id", "day").agg(F.count("*").alias("n"), F.sum("net").alias("net"))
    return daily.fillna(0.0, "net").checkpoint()


def buyers_at(history: DataFrame, date: dt.date, horizon: int) -> DataFrame:
    """Sums over each buyer's orders before ``date``, and over those within ``horizon`` days from it on."""
    age = F.datediff(F.lit(date), "day")
    within = lambda low, high, value: F.sum(F.when((age > low) & (age <= high), F.col(value)).otherwise(0))
    ever = 1 << 30
    sums = history.groupBy("user_id").agg(
        within(0, ever, "n").alias("orders"), within(0, CHURN_DAYS, "n").alias("recent_orders"),
        within(0, YEAR, "n").alias("year_orders"), within(0, ever, "net").alias("revenue"),
        within(0, YEAR, "net").alias("year_revenue"), F.min(F.when(age > 0, age)).alias("recency"),
        F.max(F.when(age > 0, age)).alias("tenure"), within(-horizon, 0, "n").alias("next_orders"),
        within(-horizon, 0, "net").alias("next_revenue"),
    )
    return sums.where("orders > 0")


def _active(history: DataFrame, date: dt.date) -> DataFrame:
    """Features of the buyers with an order in the last 90 days, and whether they then stayed away for as long."""
    buyers = buyers_at(history, date, CHURN_DAYS).where(F.col("recency") <= CHURN_DAYS)
    gap = F.greatest((F.col("tenure") - F.col("recency")) / F.greatest(F.col("orders") - 1, F.lit(1)), F.lit(1))
    log = lambda column: F.log1p(F.greatest(F.col(column), F.lit(0)))
    return buyers.withColumns(
        {
            "recency_by_gap": F.log1p(F.col("recency") / gap), "log_orders": log("orders"),
            "log_recent_orders": log("recent_orders"), "log_year_orders": log("year_orders"),
            "log_revenue": log("revenue"), "churned": (F.col("next_orders") == 0).cast("double"),
        }
    )


def fit_churn(history: DataFrame, as_of: dt.date, snapshots: int = 6) -> PipelineModel | None:
    """Fit on earlier reference dates, all of whose outcomes lie before ``as_of``; None if buyers have one outcome only."""
    dates = [as_of - dt.timedelta(days=CHURN_DAYS * k) for k in range(1, snapshots + 1)]
    known = reduce(DataFrame.union, (_active(history, date) for date in dates)).checkpoint()
    if known.select("churned").distinct().count() < 2:
        return None
    model = LogisticRegression(labelCol="churned", regParam=0.001, maxIter=50)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), model]).fit(known)


def _probability(buyers: DataFrame, model: PipelineModel | None) -> DataFrame:
    if model is None:
        return buyers.withColumn("churn_probability", F.lit(None).cast("double"))
    return model.transform(buyers).withColumn("churn_probability", vector_to_array("probability")[1])


def churn_propensity(orders: DataFrame, items: DataFrame, as_of: dt.date) -> DataFrame:
    """Probability that each active buyer places no order in the 90 days from ``as_of`` on.

    Active buyers have ordered in the 90 days before. The probability is NULL if there is no
    history to learn from.
    """
    history = order_history(orders, items)
    scored = _probability(_active(history, as_of), fit_churn(history, as_of))
    return scored.select(
        "user_id", "churn_probability", F.col("recency").cast("bigint").alias("days_inactive"),
        F.col("orders").cast("bigint").alias("order_count"),
    )


def churn_backtest(history: DataFrame, as_of: dt.date) -> dict[str, float]:
    """How a model of 90 days ago has done since: area under the curve beside that of recency alone, and the mean forecast."""
    date = as_of - dt.timedelta(days=CHURN_DAYS)
    scored = _probability(_active(history, date), fit_churn(history, date)).withColumn("recency", F.col("recency").cast("double"))
    scored = scored.select("churn_probability", "recency", "churned").checkpoint()
    area = lambda column: BinaryClassificationEvaluator(rawPredictionCol=column, labelCol="churned").evaluate(scored)
    forecast, actual = scored.agg(F.avg("churn_probability"), F.avg("churned")).first()
    return {"model": area("churn_probability"), "recency": area("recency"), "forecast": forecast, "actual": actual}


def _state() -> Column:
    """Time since the last order in four steps; those who were away for long come back less often than their rate says."""
    return F.when(F.col("recency") <= 90, 0).when(F.col("recency") <= 180, 1).when(F.col("recency") <= 365, 2).otherwise(3)


def _expected(rate_weight: float, value_weight: float) -> Column:
    """Revenue per year if buyers go on as before; those with little history are drawn towards the average one.

    The weights say how many years and
    how many orders of an average buyer count beside the buyer's own.
    """
    years = F.least(F.col("tenure"), F.lit(YEAR)) / YEAR
    rate = (F.col("year_orders") + rate_weight * F.col("all_rate")) / (years + rate_weight)
    return rate * (F.col("revenue") + value_weight * F.col("all_value")) / (F.col("orders") + value_weight)


def _with_averages(buyers: DataFrame) -> DataFrame:
    """Add the average buyer's orders per year and revenue per order."""
    years = F.least(F.col("tenure"), F.lit(YEAR)) / YEAR
    average = buyers.agg(
        (F.sum("year_orders") / F.sum(years)).alias("all_rate"), (F.sum("revenue") / F.sum("orders")).alias("all_value")
    )
    # One row.
    return buyers.withColumn("state", _state()).crossJoin(F.broadcast(average))


def value_forecast(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Sums of each buyer before ``as_of`` with ``forecast``, the net revenue expected in the year from then on.

    The year before ``as_of`` decides how much a buyer's own history counts, and how much of the
    expected revenue really comes, by the time since the last order.
    """
    past = _with_averages(buyers_at(history, as_of - dt.timedelta(days=YEAR), YEAR)).checkpoint()
    # The few largest buyers would outweigh all others in squared errors.
    largest = past.agg(F.percentile_approx("orders", 0.999, 100_000)).first()[0] or 0
    weights = [(rate, value) for rate in (0.1, 0.3, 1.0, 3.0) for value in (1.0, 3.0, 10.0, 30.0)]
    actual, sums = F.col("next_revenue"), []
    for k, pair in enumerate(weights):
        expected = _expected(*pair)
        sums += [F.sum(expected * actual).alias(f"both_{k}"), F.sum(expected * expected).alias(f"square_{k}")]
    # Four rows: the share that fits best in each state lowers the squared error by both * both / square.
    states = [r.asDict() for r in past.where(F.col("orders") <= largest).groupBy("state").agg(*sums).collect()]
    gain = lambda k: sum(r[f"both_{k}"] ** 2 / r[f"square_{k}"] for r in states if r[f"square_{k}"])
    best = max(range(len(weights)), key=gain)
    share = F.lit(1.0)
    for r in states:
        if r[f"square_{best}"]:
            share = F.when(F.col("state") == r["state"], r[f"both_{best}"] / r[f"square_{best}"]).otherwise(share)
    now = _with_averages(buyers_at(history, as_of, YEAR))
    # The average says nothing of accounts beyond all that this was learned from; they go on as last year.
    own = F.col("year_revenue") * YEAR / F.least(F.col("tenure"), F.lit(YEAR))
    forecast = F.when(F.col("orders") > largest, own).otherwise(_expected(*weights[best]) * share)
    return now.withColumns({"forecast": F.greatest(forecast, F.lit(0.0)), "usual": F.col("orders") <= largest})


def customer_value_forecast(orders: DataFrame, items: DataFrame, as_of: dt.date) -> DataFrame:
    """Net revenue that each buyer will probably bring in the twelve months from ``as_of`` on."""
    return value_forecast(order_history(orders, items), as_of).select(
        "user_id", F.round("forecast", 2).alias("forecast_revenue"), F.round("year_revenue", 2).alias("last_year_revenue"),
        F.col("orders").cast("bigint").alias("order_count"),
    )


def value_backtest(history: DataFrame, as_of: dt.date) -> dict[str, float]:
    """Error over the last year, beside that of expecting the year before again.

    ``model`` and ``same_as_last_year`` are roots of the mean squared error over all buyers but the largest
    accounts, whose forecast is their last year; a single one of them would outweigh all others.
    The ``absolute`` errors are means over all buyers.
    """
    then = value_forecast(history, as_of - dt.timedelta(days=YEAR))
    miss = lambda column: F.col(column) - F.col("next_revenue")
    root = lambda column: F.sqrt(F.avg(F.when(F.col("usual"), F.pow(miss(column), F.lit(2)))))
    names = {"model": "forecast", "same_as_last_year": "year_revenue"}
    errors = {name: root(column) for name, column in names.items()}
    errors |= {f"{name}_absolute": F.avg(F.abs(miss(column))) for name, column in names.items()}
    return then.agg(*(error.alias(name) for name, error in errors.items())).first().asDict()
