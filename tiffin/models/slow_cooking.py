"""Predict the risk that an order exceeds the cooking time limit, from its size and the time of day."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, lit, log1p

from tiffin import shop
from tiffin.functions.times import hour_of_day, instant, seconds_between
from tiffin.models.features import daily_fourier_features
from tiffin.operators.facts import build_order_facts
from tiffin.operators.lifecycle import join_milestones
from tiffin.workspace import materialize


def build_cooking_examples(
    orders: DataFrame, statuses: DataFrame, limit: timedelta = shop.COOKING_LIMIT
) -> DataFrame:
    """Return orders that were cooked and then dispatched, with their size, ``start``, ``end`` and ``is_slow`` label."""
    order_sizes = build_order_facts(orders).select(
        "order_id", "seq", "products_ordered", "total_quantity"
    )
    with_milestones = join_milestones(
        order_sizes, statuses, start=shop.COOKING, end=shop.DISPATCHED
    )
    examples = with_milestones.where(col("start") <= col("end"))
    return examples.withColumn(
        "is_slow", seconds_between("start", "end") > limit.total_seconds()
    )


def fit(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on the output of ``build_cooking_examples``, or return None if it is empty.

    Identical examples are first aggregated into weighted rows, so the solver iterates over a small table.
    """
    counts = materialize(
        _add_feature_columns(examples)
        .groupBy("lines", "quantity", "hour", "is_slow")
        .count()
    )
    if counts.isEmpty():
        return None
    training_data = counts.select(
        _build_feature_vector(), col("is_slow").cast("double").alias("label"), "count"
    )
    return LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4).fit(
        training_data
    )


def predict_risk(
    model: LogisticRegressionModel | None, examples: DataFrame
) -> DataFrame:
    """Add ``risk``, predicted from order size and cooking ``start`` time. Defaults to 0.5 without a model."""
    if model is None:
        return examples.withColumn("risk", lit(0.5))
    scored = model.transform(
        _add_feature_columns(examples).select(
            *examples.columns, _build_feature_vector()
        )
    )
    return scored.select(
        *examples.columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def backtest(orders: DataFrame, statuses: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the examples that ended before ``cutoff`` and score those that started at or after it."""
    examples = materialize(build_cooking_examples(orders, statuses))
    model = fit(examples.where(col("end") < instant(cutoff)))
    return predict_risk(model, examples.where(col("start") >= instant(cutoff))).select(
        "order_id", "is_slow", "risk"
    )


def _add_feature_columns(examples: DataFrame) -> DataFrame:
    lines, quantity = (
        greatest(name, lit(0)) for name in ("products_ordered", "total_quantity")
    )
    return examples.withColumns(
        {"lines": lines, "quantity": quantity, "hour": hour_of_day("start")}
    )


def _build_feature_vector() -> Column:
    """Assemble the features. Sizes are log-scaled, with a quadratic term so risk can plateau for very large orders."""
    size_features = [
        log1p(name) ** power for name in ("lines", "quantity") for power in (1, 2)
    ]
    return array_to_vector(
        array(*size_features, *daily_fourier_features(col("hour")))
    ).alias("features")
