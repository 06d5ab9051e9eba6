"""Plan shapes that matter at scale: filters reach the scan, top-k is limited map-side, no nested loops."""

from ledgerlens.plans import reports, summaries
from ledgerlens.plans.aml import rules


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_nightly_summary_filter_reaches_the_scan(spark, sf001):
    plan = _plan(summaries.run_daily_summary_two_leg(spark, sf001))
    assert "PushedFilters: [IsNotNull(transaction_timestamp), GreaterThanOrEqual(transaction_timestamp" in plan


def test_lookup_filter_reaches_the_scan(spark, sf001):
    plan = _plan(reports.run_transaction_lookup(spark, sf001))
    assert "EqualTo(transaction_id,1000)" in plan


def test_per_customer_top_k_is_limited_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(reports.run_customer_transactions_latest(spark, sf001))


def test_rule_plans_have_no_nested_loops(spark, sf001):
    for job in (rules.run_structuring, rules.run_rapid_movement, rules.run_dormant_account,
                rules.run_velocity_spike):
        plan = _plan(job(spark, sf001))
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(rules.run_large_transaction(spark, sf001))
    assert "remarks" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_trailing_windows_use_cumulative_frames_only(spark, sf001):
    from ledgerlens.plans import patterns
    for df in (rules.run_structuring(spark, sf001), rules.run_rapid_movement(spark, sf001),
               patterns.run_rolling_24h_account_stats(spark, sf001)):
        plan = _plan(df)
        assert "RangeFrame, unboundedpreceding$(), currentrow$()" in plan
        assert "RangeFrame, -86400000000, currentrow$()" not in plan
        assert "RangeFrame, -7200000000, currentrow$()" not in plan
