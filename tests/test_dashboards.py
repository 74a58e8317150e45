"""Tests for dashboard filters and for sampled, approximate and pivoted results."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import marketing
from tallyhouse.analytics.queries import approx_monthly_visitors
from tallyhouse.dashboards import lifetime_value, queries
from tallyhouse.plain_sql import definitions, build_standalone_query, prepend_ctes
from tallyhouse.plans.warehouse import LiveModels
from tallyhouse.sources.literal import create_local_dataframe
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    get_sample_folder,
)

EXACT_VISITORS_SQL = prepend_ctes("""
    SELECT date_trunc('month', event_date)::DATE AS activity_month, acquisition_channel,
           count(*) AS events, count(DISTINCT session_id) AS sessions,
           count(DISTINCT user_id) AS users
    FROM slv_events GROUP BY CUBE (activity_month, acquisition_channel)
    """)


@pytest.fixture(scope="module")
def many_buyers(spark):
    """Return 20,000 users with a long-tailed LTV distribution, many ties and some ineligible rows."""
    user_id = F.col("id")
    ltv = F.floor(F.exp((user_id * 7919 % 1000) / 125)) - 2.0
    return spark.range(20_000).select(
        user_id.alias("user_id"),
        (user_id % 9).alias("completed_orders"),
        F.when(ltv >= 150, "standard").otherwise("low_value").alias("customer_segment"),
        ltv.alias("observed_ltv"),
        (ltv * (user_id % 5)).alias("predicted_12m_ltv"),
    )


def build_standard_segment_query(report_name, condition):
    segment_sql = f"SELECT * FROM ({definitions()[report_name]}) WHERE customer_segment = 'standard'"
    return {report_name: f"{segment_sql} AND {condition}"}


@pytest.mark.parametrize(
    "query",
    [
        queries.segment_revenue_trend,
        queries.margin_by_category,
        queries.top_countries,
        queries.subscriber_order_mix,
        queries.channel_revenue_matrix,
    ],
)
def test_segment_and_category_filters(spark, messy_folder, query):
    filtered = query(spark, messy_folder, segment="standard", category="hats")
    cte_overrides = build_standard_segment_query(
        "rpt_revenue_by_segment", "category = 'hats'"
    )
    expected = run_sql(
        messy_folder, build_standalone_query(query.__name__, cte_overrides)
    )
    assert expected.num_rows
    assert_same_rows(filtered, expected)


def test_rfm_channel_matrix_matches_pivoted_cohort_table(spark, messy_folder):
    pivoted = queries.rfm_channel_matrix(spark, messy_folder).toPandas()
    cells = pivoted.set_index("acquisition_channel").stack().to_dict()
    assert cells == pytest.approx(
        {
            (row["acquisition_channel"], f"{row['cohort_month']:%Y-%m}"): row[
                "rfm_composite_score"
            ]
            for row in run_sql(
                messy_folder, build_standalone_query("channel_cohort_quality")
            ).to_pylist()
        }
    )


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([-5, 0, 1, 59.9, 60, 60], [(1, 2), (2, 1), (60, 3)]),
        ([-3, 0, 0], [(1, 3)]),
        ([-3, -1], [(1, 1)]),
    ],
)
def test_histogram_bin_edges(spark, values, bins):
    schema = "completed_orders INT, customer_segment STRING, observed_ltv DOUBLE"
    report = create_local_dataframe(
        spark, [(1, "low_value", float(value)) for value in values], schema
    )
    assert (
        collect_sorted_rows(
            lifetime_value.build_histogram(report), "bin_number", "customers"
        )
        == bins
    )


def test_sample_is_uniform_and_independent_of_row_order(many_buyers):
    sample = lifetime_value.sample(many_buyers)
    assert_same_rows(
        sample, lifetime_value.sample(many_buyers.repartition(3, "observed_ltv"))
    )

    sampled_users = sample.toPandas()
    users = many_buyers.toPandas()
    eligible = users.query(
        "completed_orders > 0 and observed_ltv > 0 and predicted_12m_ltv > 0"
    )
    assert sampled_users.user_id.nunique() == len(sampled_users) == 5000 < len(eligible)
    assert sampled_users.user_id.isin(eligible.user_id).all()
    for predicate in (
        "customer_segment == 'standard'",
        f"user_id < {eligible.user_id.median()}",
    ):
        assert sampled_users.eval(predicate).mean() == pytest.approx(
            eligible.eval(predicate).mean(), abs=0.02
        )
    p99 = sampled_users[["observed_ltv", "predicted_12m_ltv"]].quantile(0.99)
    assert np.allclose(sampled_users.axis_cap, p99.max())


def test_sample_includes_all_rows_of_small_population(spark, messy_folder):
    population_sql = prepend_ctes(
        "SELECT user_id, customer_segment, observed_ltv, predicted_12m_ltv FROM buyers "
        "WHERE observed_ltv > 0"
    )
    sample = queries.ltv_sample(spark, messy_folder)
    assert_matches_sql(sample.drop("axis_cap"), messy_folder, population_sql)


def test_approx_quantiles_are_within_rank_tolerance(many_buyers):
    buyers = collect_sorted_rows(
        many_buyers.where("completed_orders > 0"), "observed_ltv", "customer_segment"
    )
    estimates = collect_sorted_rows(lifetime_value.estimate_quantiles(many_buyers))
    assert len(estimates) == 9
    for segment, percentile, customer_count, estimate in estimates:
        values = [
            value
            for value, buyer_segment in buyers
            if segment in (buyer_segment, "All")
        ]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = len(values) / 1000 + 1
        assert customer_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * percentile / 100
            <= max_rank + tolerance
        )


@pytest.mark.parametrize("size", ["messy", "sf0.1"])
def test_approx_visitor_counts_are_within_five_percent(spark, messy_folder, size):
    source_dir = messy_folder if size == "messy" else get_sample_folder(size)
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_monthly_visitors(spark, source_dir))
    }
    exact = [
        tuple(row.values())
        for row in run_sql(source_dir, EXACT_VISITORS_SQL).to_pylist()
    ]
    assert len(estimated) == len(exact)
    for month, channel, events, sessions, users in exact:
        assert estimated[month, channel][0] == events
        assert estimated[month, channel][1:] == pytest.approx(
            (sessions, users), rel=0.05
        )


def test_attribution_is_unchanged_by_timeline_slicing(spark, messy_folder):
    models = LiveModels(spark, messy_folder)
    orders = models["fct_orders"]
    events = models["slv_events"]
    report = marketing.touch_attribution(orders, events, rows_per_slice=3)
    assert_matches_sql(
        report, messy_folder, build_standalone_query("touch_attribution")
    )
