import pytest

from ledgerlens.plans.aml import backtest, rules_sql

from .oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_threshold_backtest_matches_sql_statement(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches_sql(backtest.run_threshold_backtest(spark, base), rules_sql.THRESHOLD_BACKTEST_SQL, base)
