"""Tests that compare sketches with exact results and evaluate models on held-out days."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import at, make_df, line, order
from tests.support import assert_rows_equal, to_sorted_rows, run_sql
from tiffin.models import demand, zones
from tiffin.operators.facts import parse_order_timestamps
from tiffin.plans import estimates
from tiffin.plans.inputs import REPORT_DAY
from tiffin.plans.inputs_sql import (
    LATEST_ORDERS_CTE,
    MILESTONES_CTE,
    PLACED,
    STATUSES,
    lines_cte,
    seconds,
)

CUTOFF = REPORT_DAY.replace(tzinfo=None)
IN_CITY = "lat BETWEEN 12.8 AND 13.2 AND lon BETWEEN 77.4 AND 77.8"
WITH_MILESTONES = f"WITH {PLACED}, {STATUSES}, {LATEST_ORDERS_CTE}, {MILESTONES_CTE} FROM final JOIN milestones USING (order_id)"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def test_approx_reach_is_within_five_percent_at_every_cube_level(spark, data_dir):
    sql = f"""WITH {PLACED}, {lines_cte('placed')}
        SELECT category, ts::DATE AS order_date, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS users
        FROM lines JOIN menu_products USING (product_id) WHERE category IS NOT NULL GROUP BY CUBE (1, 2)"""
    expected = {
        (row["category"], row["order_date"]): row
        for row in run_sql(sql, data_dir).to_pylist()
    }
    actual = estimates.approx_category_reach(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for row in actual:
        for metric in ("orders", "users"):
            assert row[metric] == pytest.approx(
                expected[row.category, row.order_date][metric], rel=0.05, abs=2
            )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = f"""{WITH_MILESTONES} SELECT date_trunc('hour', ts) AS hour_start,
           list({seconds('ts', 'delivered_at')}) AS waits
        WHERE delivered_at > ts GROUP BY 1"""
    durations_by_hour = {
        row["hour_start"]: np.array(row["waits"])
        for row in run_sql(sql, data_dir).to_pylist()
    }
    actual = (
        estimates.approx_delivery_percentiles(spark, data_dir).toArrow().to_pylist()
    )
    assert len(actual) == len(durations_by_hour)
    for row in actual:
        durations = durations_by_hour[row["hour_start"].replace(tzinfo=None)]
        assert row["deliveries"] == len(durations)
        for percentile in (50, 75, 90, 99):
            ranks = np.flatnonzero(np.sort(durations) == row[f"p{percentile}_s"]) + 1
            assert (
                np.abs(ranks - len(durations) * percentile / 100).min()
                <= len(durations) / 100 + 1
            )


def test_approx_best_sellers_match_exact_counts(spark, data_dir):
    sql = f"""WITH {PLACED}, {lines_cte('placed')}
        SELECT ts::DATE AS day, product_id, count(*) AS n, sum(n) OVER (PARTITION BY day)::BIGINT AS total
        FROM lines WHERE product_id IS NOT NULL GROUP BY 1, 2"""
    actual = {
        row[:2]: row[2:]
        for row in to_sorted_rows(estimates.approx_best_sellers(spark, data_dir))
    }
    for day, product_id, count, total in to_sorted_rows(run_sql(sql, data_dir)):
        if (day, product_id) in actual:
            assert count >= total * 0.005
            assert actual.pop((day, product_id)) == (
                pytest.approx(count, abs=total * 0.001 + 1),
                total,
            )
        else:
            assert count < total * 0.01
    assert not actual


def test_approx_best_sellers_stay_accurate_beyond_sketch_capacity(spark, tables):
    frequent_products = ["top"] * 9000 + ["edge"] * 500 + ["rare"] * 249
    products = np.random.default_rng(0).permutation(
        frequent_products
        + [f"tail-{n}" for n in range(50_000 - len(frequent_products))]
    )
    orders = [
        order(str(n), 0, items=[None, line(None), *map(line, basket)])
        for n, basket in enumerate(products.reshape(-1, 10))
    ]
    actual = {
        row.product_id: row
        for row in estimates.approx_best_sellers(
            spark, tables(order_events=orders)
        ).collect()
    }
    assert actual.keys() == {"top", "edge"}
    for product, row in actual.items():
        assert (row.order_date, row.day_lines) == (at(0).date(), 50_000)
        assert row.line_count == pytest.approx(frequent_products.count(product), abs=51)


def test_zones_are_compact_and_centred(spark, data_dir):
    points = run_exact_query(
        f"WITH {PLACED}, {LATEST_ORDERS_CTE} SELECT order_id, lat, lon FROM final WHERE {IN_CITY}",
        data_dir,
    )
    assignments = estimates.cluster_delivery_zones(spark, data_dir).toPandas()
    assert sorted(assignments.order_id) == sorted(points.order_id)

    assigned_points = assignments.merge(points)
    zone_means = assigned_points.drop(columns="order_id").groupby("zone_id").mean()
    positions = assigned_points[["lat", "lon"]].to_numpy()
    centroids = zone_means[["centre_lat", "centre_lon"]].to_numpy()
    assert list(zone_means.index) == list(range(1, 9))
    assert (
        np.linalg.norm(zone_means[["lat", "lon"]].to_numpy() - centroids, axis=1).max()
        <= 0.002
    )
    sq_distances = ((positions[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(assigned_points)), assigned_points.zone_id - 1
    ]
    assert assigned_sq_distances == pytest.approx(sq_distances.min(axis=1))
    assert (
        assigned_sq_distances.sum()
        <= ((positions - positions.mean(axis=0)) ** 2).sum() / 3
    )


@pytest.mark.parametrize("distinct", [1, 3])
def test_each_distinct_point_gets_a_zone_when_fewer_points_than_zones(spark, distinct):
    rows = [
        order(str(n), 0, delivery_lat=f"13.0000{n % distinct + 1}", delivery_lon="77.5")
        for n in range(9)
    ]
    actual_df = zones.assign_delivery_zones(
        parse_order_timestamps(make_df(spark, "order_events", rows))
    )
    assert_rows_equal(
        actual_df,
        [
            (row["order_id"], n % distinct + 1, float(row["delivery_lat"]), 77.5)
            for n, row in enumerate(rows)
        ],
    )


def test_delivery_time_model_halves_median_baseline_mae(spark, data_dir):
    sql = f"""{WITH_MILESTONES} SELECT order_id, dispatched_at, {seconds('dispatched_at', 'delivered_at')} AS actual_s
        WHERE {IN_CITY} AND actual_s > 0"""
    predictions_df = estimates.predict_delivery_time(spark, data_dir)
    assert_rows_equal(
        predictions_df.drop("predicted_s"),
        run_sql(f"{sql} AND dispatched_at >= '{CUTOFF}'", data_dir),
    )

    holdout = predictions_df.toPandas()
    training = run_exact_query(f"{sql} AND delivered_at < '{CUTOFF}'", data_dir)
    assert np.isfinite(holdout.predicted_s).all() and (holdout.predicted_s >= 0).all()
    if len(training) >= 1000:
        assert (holdout.predicted_s - holdout.actual_s).abs().mean() <= (
            training.actual_s.median() - holdout.actual_s
        ).abs().mean() / 2


def test_slow_cooking_model_meets_auc_threshold(spark, data_dir):
    sql = f"""{WITH_MILESTONES} SELECT order_id, {seconds('cooked_at', 'dispatched_at')} > 60 AS is_slow
        WHERE cooked_at <= dispatched_at"""
    predictions_df = estimates.predict_slow_cooking(spark, data_dir)
    assert_rows_equal(
        predictions_df.drop("risk"),
        run_sql(f"{sql} AND cooked_at >= '{CUTOFF}'", data_dir),
    )

    holdout = predictions_df.toPandas()
    assert holdout.risk.between(0, 1).all()
    if len(run_exact_query(f"{sql} AND dispatched_at < '{CUTOFF}'", data_dir)) >= 1000:
        positive_scores, negative_scores = (
            holdout.risk[holdout.is_slow == label].to_numpy() for label in (True, False)
        )
        roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
        assert roc_auc >= 0.8


def test_forecast_outperforms_mean_baseline(spark, sample_dir):
    sql = f"""WITH {PLACED}, {LATEST_ORDERS_CTE}, {lines_cte('final')},
        sold AS (SELECT category, date_trunc('hour', ts) AS hour_start, coalesce(sum(quantity), 0) AS units
                 FROM lines JOIN menu_products USING (product_id) WHERE category IS NOT NULL GROUP BY 1, 2),
        flat AS (SELECT category, sum(units) / 72 AS mean, TIMESTAMP '{CUTOFF}' + to_hours(unnest(range(18))) AS ahead
                 FROM sold WHERE hour_start < '{CUTOFF}' AND hour_start >= '2024-01-27' GROUP BY 1)
        SELECT flat.category, ahead AS hour_start, coalesce(units, 0)::BIGINT AS actual_quantity, mean
        FROM flat LEFT JOIN sold ON sold.category = flat.category AND sold.hour_start = ahead"""
    expected = run_sql(sql, sample_dir)
    forecast_df = estimates.forecast_category_demand(spark, sample_dir)
    assert_rows_equal(
        forecast_df.drop("forecast_quantity"), expected.drop_columns("mean")
    )

    baseline = expected.to_pandas()
    forecast = forecast_df.toPandas()
    assert (forecast.forecast_quantity >= 0).all()
    baseline_mae = (baseline["mean"] - baseline.actual_quantity).abs().mean()
    assert (
        forecast.forecast_quantity - forecast.actual_quantity
    ).abs().mean() <= 0.8 * baseline_mae


def test_forecast_ignores_orders_after_cutoff_and_is_non_negative(spark):
    menu_df = make_df(
        spark,
        "menu_products",
        [{"product_id": name, "category": name} for name in ("pie", "refund", "new")],
    )
    training_order = order(
        "before",
        -86400,
        items=[line("pie", 6), line("refund", -1), line("refund", None)],
    )
    holdout_order = order("after", 0, items=[line("pie", 100), line("new")])
    forecast_df = demand.backtest(
        parse_order_timestamps(
            make_df(spark, "order_events", [training_order, holdout_order])
        ),
        menu_df,
        at(-30),
        hours_ahead=1,
    )
    assert_rows_equal(
        forecast_df, [("pie", at(-30), 100, 2.0), ("refund", at(-30), 0, 0.0)]
    )


def test_recommendations_fill_top_k_with_unpurchased_products_and_outperform_popularity(
    spark, data_dir
):
    sql = f"""WITH {PLACED}, {LATEST_ORDERS_CTE}, {lines_cte('final')}
        SELECT user_id, product_id, ts
        FROM lines SEMI JOIN menu_products USING (product_id) WHERE user_id IS NOT NULL"""
    purchases = run_exact_query(sql, data_dir)
    training = purchases[purchases.ts < CUTOFF]
    training_by_user, holdout_by_user = (
        split.groupby("user_id").product_id.agg(set)
        for split in (training, purchases[purchases.ts >= CUTOFF])
    )
    buyer_counts = training.groupby("product_id").user_id.nunique()
    products_by_popularity = sorted(
        run_exact_query("FROM menu_products", data_dir).product_id,
        key=lambda product: (-buyer_counts.get(product, 0), product),
    )

    recommendations = estimates.recommend_products(spark, data_dir).toPandas()
    hits = baseline_hits = 0
    assert set(recommendations.user_id) <= set(training_by_user.index)
    for user_id, purchased in training_by_user.items():
        candidates = [
            product for product in products_by_popularity if product not in purchased
        ]
        user_recs = recommendations[recommendations.user_id == user_id]
        assert sorted(user_recs.place) == list(range(1, len(candidates[:10]) + 1))
        assert user_recs.product_id.is_unique and set(user_recs.product_id) <= set(
            candidates
        )
        hits += len(holdout_by_user.get(user_id, set()) & set(user_recs.product_id))
        baseline_hits += len(holdout_by_user.get(user_id, set()) & set(candidates[:10]))
    if len(training_by_user) >= 300:
        assert hits > baseline_hits
