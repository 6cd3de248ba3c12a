"""What customers will spend next, learnt from what they did before an earlier day and spent after it."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.config import MODEL_FEATURES
from churnlab.functions.columns import draw
from churnlab.operators.models import FIT_ROWS, training_partitions

#: Spend in the days before the forecast, in days back from it.
RECENT = (30, 90, 180)
INPUTS = (*MODEL_FEATURES, *(f"spent_{days}" for days in RECENT), *(f"bought_{days}" for days in RECENT))


def recent_spend(purchases: DataFrame, day: str) -> DataFrame:
    """Per customer, spend and priced purchases in the ``RECENT`` days up to ``day``."""
    ago = F.datediff(F.lit(day).cast("date"), F.col("date"))
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    rows = purchases.where(F.col("customer_id").isNotNull() & ago.between(0, max(RECENT) - 1))
    sums = [F.coalesce(F.sum(F.when(ago < days, amount)), F.lit(0.0)).alias(f"spent_{days}") for days in RECENT]
    return rows.groupBy("customer_id").agg(*sums, *[F.count(F.when(ago < days, amount)).alias(f"bought_{days}") for days in RECENT])


def spend_forecast(known: DataFrame, now: DataFrame, seed: int = 42) -> DataFrame:
    """``now`` with ``forecast_spend``, never negative, by a forest fitted on the ``later_spend`` of ``known``.

    Both hold ``INPUTS``. Spend is learnt on a log scale, so a few very large
    customers don't decide the trees. At most about ``FIT_ROWS`` customers,
    drawn by hash, are fitted on.
    """
    size = known.count()
    train = known.where(draw(seed, "fit", F.col("customer_id")) * size < FIT_ROWS)
    train = train.withColumn("_label", F.log1p(F.greatest("later_spend", F.lit(0.0)))).select("_label", *INPUTS)
    forest = RandomForestRegressor(featuresCol="_inputs", labelCol="_label", predictionCol="_log", numTrees=60, maxDepth=8, seed=seed)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(INPUTS), outputCol="_inputs"), forest]).fit(
        train.repartition(training_partitions(known.sparkSession, min(size, FIT_ROWS))))
    return model.transform(now).withColumn("forecast_spend", F.greatest(F.expm1("_log"), F.lit(0.0))).drop("_inputs", "_log")
