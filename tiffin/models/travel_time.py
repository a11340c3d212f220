"""Predict travel time from distance and time of day.

The target is the log ratio of actual travel time to the constant-speed estimate. The log scale limits the
influence of outliers, such as an occasional two-hour trip, and prevents negative predictions.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exp, lit, log, unix_millis

from tiffin import shop
from tiffin.functions.geo import is_in_bounding_box, point, travel_seconds
from tiffin.functions.times import DAY, HOUR, instant, to_millis
from tiffin.models.features import daily_fourier_features
from tiffin.operators.delivery import get_completed_trips
from tiffin.workspace import materialize

# Added to every estimate to avoid log(0) for zero-distance trips.
_HANDOVER_S = 5


def fit(trips: DataFrame) -> LinearRegressionModel | None:
    """Fit closed-form least squares on ``delivery.get_completed_trips``, or return None if there are no trips."""
    if trips.isEmpty():
        return None
    training_data = _add_features(trips).withColumn(
        "label", log(col("actual_s") / col("estimate_s"))
    )
    return LinearRegression(solver="normal", regParam=0.001).fit(training_data)


def predict_travel_time(
    model: LinearRegressionModel | None, trips: DataFrame
) -> DataFrame:
    """Add ``predicted_s`` from ``distance_m`` and ``dispatched_at``. Uses the baseline estimate without a model."""
    with_features = _add_features(trips)
    scored = (
        model.transform(with_features)
        if model
        else with_features.withColumn("prediction", lit(0.0))
    )
    return scored.select(
        *trips.columns, (col("estimate_s") * exp("prediction")).alias("predicted_s")
    )


def backtest(orders: DataFrame, statuses: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the city trips delivered before ``cutoff`` and predict those dispatched at or after it."""
    trips = materialize(
        get_completed_trips(orders, statuses).where(
            is_in_bounding_box(point("lat", "lon"), *shop.CITY_BOUNDS)
        )
    )
    model = fit(trips.where(col("delivered_at") < instant(cutoff)))
    test_trips = trips.where(col("dispatched_at") >= instant(cutoff))
    return predict_travel_time(model, test_trips).select(
        "order_id", "dispatched_at", "actual_s", "predicted_s"
    )


def _add_features(trips: DataFrame) -> DataFrame:
    estimate = travel_seconds("distance_m", shop.COURIER_SPEED_KMH) + _HANDOVER_S
    hour = unix_millis("dispatched_at") % to_millis(DAY) / to_millis(HOUR)
    return trips.withColumns(
        {
            "estimate_s": estimate,
            "features": array_to_vector(
                array(log(estimate), *daily_fourier_features(hour))
            ),
        }
    )
