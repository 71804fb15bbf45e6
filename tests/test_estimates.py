"""Approximate answers stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from sessionflow.functions.columns import event_date, key_struct
from sessionflow.operators.filters import filter_user_actions
from sessionflow.plans import estimates, session_reports
from sessionflow.sources.tables import USAGE_EVENTS, load


def test_daily_active_users_within_error(spark, sf001):
    usage = load(spark, sf001, USAGE_EVENTS)
    actions = filter_user_actions(usage).where(F.col("timestamp").isNotNull())
    exact = actions.groupBy(event_date("timestamp").alias("date"), "product_code").agg(
        F.count_distinct("user_id").alias("exact")
    )
    est = estimates.approx_daily_active_users(spark, sf001).withColumnRenamed("product_code", "p")
    cond = (exact.date == est.date) & exact.product_code.eqNullSafe(est.p)
    joined = exact.join(est, cond, "full_outer").collect()
    assert len(joined) == est.count() == exact.count()
    for r in joined:
        if r.exact < 100:
            assert abs(r.users_estimate - r.exact) <= 5
        else:
            assert abs(r.users_estimate - r.exact) <= 0.05 * r.exact


def test_distinct_events_within_error(spark, sf001):
    usage = load(spark, sf001, USAGE_EVENTS)
    exact = usage.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(key_struct()).alias("exact")
    )
    est = estimates.approx_distinct_events(spark, sf001)
    for r in exact.join(est, "batch_date").collect():
        assert r.n == r.rows
        assert abs(r.keys_estimate - r.exact) <= 0.05 * r.exact


def test_heavy_users_meet_their_bounds(spark, sf001):
    usage = load(spark, sf001, USAGE_EVENTS)
    total = usage.count()
    exact = {
        r.user_id: r.n
        for r in usage.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    got = {r.user_id: r.rows_estimate for r in estimates.approx_heavy_users(spark, sf001).collect()}
    for user, n in exact.items():
        if n >= 0.01 * total:
            assert user in got
    for user, est in got.items():
        assert exact[user] >= 0.005 * total
        assert abs(est - exact[user]) <= 0.001 * total


def test_duration_quantiles_are_actual_values_near_the_rank(spark, sf001):
    summary = session_reports.session_summary(spark, sf001)
    est = {r.product_code: r for r in session_reports.approx_session_duration_quantiles(spark, sf001).collect()}
    for product in est:
        durations = sorted(
            r.duration_seconds for r in summary.where(F.col("product_code") == product).select("duration_seconds").collect()
        )
        n = len(durations)
        for q, value in ((0.5, est[product].p50), (0.9, est[product].p90), (0.99, est[product].p99)):
            assert value in durations
            lo = durations.index(value)
            hi = n - 1 - durations[::-1].index(value)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n
