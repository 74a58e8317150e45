"""Tests for the ML models: holdout accuracy, temporal data leakage and cluster quality."""

import itertools
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.regression import GeneralizedLinearRegressionModel

from tallyhouse.learning import churn_risk, queries
from tallyhouse.learning.clusters import fit_weighted_kmeans
from tallyhouse.plain_sql import build_standalone_query, prepend_ctes
from tallyhouse.plans.warehouse import LiveModels
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    get_sample_folder,
)
from tests.shops import parse_utc, generate_dirty_shop, write_shop

CHURN_CUTOFF = parse_utc("2025-04-02")
REVENUE_CUTOFF = parse_utc("2025-01-01")

CHURN_OUTCOMES_SQL = """
    SELECT user_id, DATE '2025-04-02' - max(created_at::DATE) FILTER (created_at < '2025-04-02')
               AS days_since_last_order,
           NOT bool_or(created_at >= '2025-04-02' AND created_at < '2025-07-01') AS churned
    FROM shop_orders WHERE user_id IN (SELECT id FROM shop_users)
    GROUP BY user_id HAVING days_since_last_order <= 90
"""
PRE_CUTOFF_QUERIES = {
    table: f"SELECT * FROM {table} WHERE created_at < '2025-01-01'"
    for table in ("shop_orders", "order_items")
}
REVENUE_OUTCOMES_SQL = prepend_ctes(
    """
    SELECT user_id, predicted_12m_ltv / 2 AS formula_revenue,
           coalesce(sum(order_revenue) FILTER (
               is_completed AND order_date BETWEEN '2025-01-01' AND '2025-06-30'
           ), 0) AS actual_revenue
    FROM past_buyers LEFT JOIN fct_orders USING (user_id) GROUP BY ALL
    """,
    given={"past_buyers": build_standalone_query("buyers", PRE_CUTOFF_QUERIES)},
)


def compute_roc_auc(labels, scores):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def write_shop_before_cutoff(cutoff, folder):
    shop = generate_dirty_shop(seed=1)
    for table in ("shop_orders", "order_items", "web_events"):
        shop[table] = [row for row in shop[table] if row["created_at"] < cutoff]
    return write_shop(folder, shop)


def test_churn_model_outperforms_recency_and_base_rate_baselines(spark):
    users_pdf = queries.churn_risk_model(spark, get_sample_folder("sf0.1")).toPandas()
    churned = users_pdf.churned
    probability = users_pdf.churn_probability
    assert len(users_pdf) >= 1000
    recency_auc = compute_roc_auc(churned, users_pdf.days_since_last_order)
    assert compute_roc_auc(churned, probability) > recency_auc
    assert ((probability - churned) ** 2).mean() < churned.var(ddof=0)


def test_ltv_model_outperforms_formula_baseline(spark):
    users_pdf = queries.ltv_model(spark, get_sample_folder("sf0.1")).toPandas()
    mae = users_pdf.sub(users_pdf.actual_revenue, axis=0).abs().mean()
    rank_correlations = users_pdf.rank().corr().actual_revenue
    assert len(users_pdf) >= 1000
    assert mae.predicted_revenue < mae.formula_revenue
    assert rank_correlations.predicted_revenue > rank_correlations.formula_revenue


def test_upsell_model_outperforms_revenue_gap_and_recency_baselines(spark):
    users_pdf = queries.upsell_model(spark, get_sample_folder("sf0.1")).toPandas()
    upgraded = users_pdf.upgraded
    probability = users_pdf.upsell_probability
    baseline_scores = (-users_pdf.revenue_gap, -users_pdf.days_since_last_order)
    baseline_aucs = [compute_roc_auc(upgraded, score) for score in baseline_scores]
    assert len(users_pdf) >= 1000
    assert compute_roc_auc(upgraded, probability) > max(baseline_aucs)
    assert ((probability - upgraded) ** 2).mean() < upgraded.var(ddof=0)


def test_upsell_model_has_no_temporal_leakage(spark, messy_folder, tmp_path):
    def build_users_query(cutoff):
        tables = ("shop_orders", "order_items")
        pre_cutoff_queries = {
            name: f"SELECT * FROM {name} WHERE created_at < '{cutoff}'"
            for name in tables
        }
        return build_standalone_query("dim_users", pre_cutoff_queries)

    outcomes_sql = f"""
        SELECT user_id, past.customer_segment,
               DATE '2025-04-02' - past.last_order_at::DATE AS days_since_last_order,
               if(past.customer_segment = 'standard', 500, 150) - past.lifetime_revenue
                   AS revenue_gap,
               later.lifetime_revenue >= if(past.customer_segment = 'standard', 500, 150)
                   AS upgraded
        FROM ({build_users_query("2025-04-02")}) past JOIN ({build_users_query("2025-07-01")}) later
            USING (user_id)
        WHERE past.completed_orders > 0 AND past.customer_segment <> 'high_value'
    """
    scored_df = queries.upsell_model(spark, messy_folder)
    assert_matches_sql(scored_df.drop("upsell_probability"), messy_folder, outcomes_sql)
    pre_cutoff_scored_df = queries.upsell_model(
        spark, write_shop_before_cutoff(CHURN_CUTOFF, tmp_path)
    )
    assert_same_rows(pre_cutoff_scored_df.drop("upgraded"), scored_df.drop("upgraded"))


def test_churn_model_has_no_temporal_leakage_and_can_be_reloaded(
    spark, messy_folder, tmp_path
):
    scored_df = queries.churn_risk_model(
        spark, messy_folder, model_path=str(tmp_path / "model")
    )
    assert_matches_sql(
        scored_df.drop("churn_probability"), messy_folder, CHURN_OUTCOMES_SQL
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted_rows(scored_df, "churn_probability")
    )

    pre_cutoff_scored_df = queries.churn_risk_model(
        spark, write_shop_before_cutoff(CHURN_CUTOFF, tmp_path / "raw")
    )
    assert_same_rows(pre_cutoff_scored_df.drop("churned"), scored_df.drop("churned"))

    models = LiveModels(spark, messy_folder)
    loaded_model = GeneralizedLinearRegressionModel.load(str(tmp_path / "model"))
    rescored_df = churn_risk.score(
        loaded_model,
        models["slv_orders"],
        models["brz_events"],
        CHURN_CUTOFF,
        timedelta(days=90),
    )
    assert_same_rows(
        rescored_df.join(scored_df, "user_id", "left_semi"), scored_df.drop("churned")
    )


def test_ltv_model_has_no_temporal_leakage(spark, messy_folder, tmp_path):
    scored_df = queries.ltv_model(spark, messy_folder)
    assert_matches_sql(
        scored_df.drop("predicted_revenue"), messy_folder, REVENUE_OUTCOMES_SQL
    )
    assert all(
        0 <= revenue < 1e9
        for (revenue,) in collect_sorted_rows(scored_df, "predicted_revenue")
    )

    pre_cutoff_scored_df = queries.ltv_model(
        spark, write_shop_before_cutoff(REVENUE_CUTOFF, tmp_path)
    )
    assert_same_rows(
        pre_cutoff_scored_df.drop("actual_revenue"), scored_df.drop("actual_revenue")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.churn_risk_model,
        queries.ltv_model,
        queries.upsell_model,
        queries.rfm_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()


def test_every_buyer_is_assigned_to_nearest_centroid(spark):
    buyers_pdf = queries.rfm_clusters(spark, get_sample_folder("sf0.01")).toPandas()
    scores = buyers_pdf.filter(like="rfm_")
    assigned_centroids = buyers_pdf.filter(like="center_").to_numpy()
    centroids = scores.groupby(buyers_pdf.cluster_id).mean()
    assert buyers_pdf.user_id.is_unique and list(centroids.index) == [1, 2, 3, 4, 5]
    assert np.allclose(centroids.loc[buyers_pdf.cluster_id], assigned_centroids)
    distances = np.linalg.norm(
        scores.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        distances.min(axis=1),
        np.linalg.norm(scores.to_numpy() - assigned_centroids, axis=1),
    )


def test_each_rfm_triple_gets_own_cluster_when_fewer_than_k(spark, tidy_folder):
    clustered_df = queries.rfm_clusters(spark, tidy_folder)
    assert collect_sorted_rows(clustered_df, "user_id", "cluster_id") == [
        (1, 1),
        (2, 2),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_kmeans_inertia_is_close_to_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    points = np.unique(rng.integers(1, 6, (8, 3)), axis=0)
    weights = 10 ** rng.integers(0, 7, len(points))

    def compute_inertia(labels):
        total = 0
        for mask in (np.equal(labels, label) for label in set(labels)):
            centroid = np.average(points[mask], axis=0, weights=weights[mask])
            total += weights[mask] @ ((points[mask] - centroid) ** 2).sum(axis=1)
        return total

    labels, _ = fit_weighted_kmeans(points, weights, 3, seed)
    assert len(set(labels)) == 3
    assert compute_inertia(labels) <= 1.05 * min(
        map(compute_inertia, itertools.product(range(3), repeat=len(points)))
    )
