"""Draft pick value chart fitted to drafted players' pay."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.operators.joins import join_null_safe
from capshare.plans.draft.charts import pick_value_chart
from capshare.plans.draft.returns import pick_cap_return
from capshare.rules import STANDARD, Rules
from capshare.sources.scratch import materialize


def fit_isotonic_curve(returns: DataFrame) -> DataFrame:
    """Return the mean ``cap_return`` per pick number and its non-increasing isotonic fit.

    Fitting the means weighted by player count gives the same curve as fitting the player-level rows.
    """
    agg_exprs = [
        F.expr("count(*) AS players"),
        F.expr("avg(cap_return) AS mean_return"),
    ]
    means = materialize(
        returns.groupBy("pick")
        .agg(*agg_exprs)
        .withColumn("at", F.col("pick").cast("double"))
    )
    if means.isEmpty():
        return means.withColumnRenamed("at", "fitted_return")
    estimator = IsotonicRegression(
        featuresCol="at",
        labelCol="mean_return",
        weightCol="players",
        predictionCol="fitted_return",
        isotonic=False,
    )
    return estimator.fit(means).transform(means).drop("at")


def pick_value_curve(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Fit a pick value curve to drafted players' subsequent pay, and join it to the standard chart."""
    chart = (
        pick_value_chart(spark, data_dir)
        .groupBy("pick")
        .agg(F.max("fs_val").alias("chart_value"))
    )
    curve = fit_isotonic_curve(pick_cap_return(spark, data_dir, rules=rules))
    return join_null_safe(curve, chart, ["pick"]).fillna(
        float(rules.default_pick_value), ["chart_value"]
    )
