import pytest

from ledgerlens.plans import patterns, patterns_sql

from .oracle import assert_matches_sql, duck

CASES = [
    (patterns.run_rolling_24h_account_stats, patterns_sql.ROLLING_24H_ACCOUNT_STATS_SQL),
    (patterns.run_running_daily_outflow, patterns_sql.RUNNING_DAILY_OUTFLOW_SQL),
    (patterns.run_hot_account_activity, patterns_sql.HOT_ACCOUNT_ACTIVITY_SQL),
    (patterns.run_round_trip_detection, patterns_sql.ROUND_TRIP_DETECTION_SQL),
    (patterns.run_customer_profile_asof, patterns_sql.CUSTOMER_PROFILE_ASOF_SQL),
    (patterns.run_watchlist_account_name_match, patterns_sql.WATCHLIST_ACCOUNT_NAME_MATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_pattern_matches_sql_statement(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_pattern_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_approx_payees_accuracy(spark, sf001):
    got = patterns.run_approx_distinct_payees_monthly(spark, sf001).toPandas()
    exact = duck(sf001).execute(patterns_sql.APPROX_PAYEES_EXACT_SQL).df()
    m = got.merge(exact, on=["from_account_no", "year_month"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["txn_count_x"] == m["txn_count_y"]).all()
    small = m[m["exact_payees"] < 20]
    assert (small["approx_payees"] == small["exact_payees"]).all()
    big = m[m["exact_payees"] >= 20]
    if len(big):
        rel = (big["approx_payees"] - big["exact_payees"]).abs() / big["exact_payees"]
        assert (rel <= 0.05).mean() >= 0.95
