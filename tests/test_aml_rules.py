import pytest

from ledgerlens.plans.aml import rules, rules_sql
from ledgerlens.sources.tables import Bank

from .oracle import assert_matches_sql


def _run(spark, base):
    bank = Bank(spark, base)
    return rules.AmlRun(bank.transactions, bank.bank_account, bank.account_holder, bank.watchlist,
                        bank.behavior_profile)


@pytest.fixture(scope="module")
def run(spark, sf001):
    return _run(spark, sf001)


CASES = [
    ("large", rules_sql.LARGE_TRANSACTION_ALERTS_SQL),
    ("blacklist", rules_sql.BLACKLIST_ALERTS_SQL),
    ("structuring", rules_sql.STRUCTURING_ALERTS_SQL),
    ("velocity", rules_sql.VELOCITY_ALERTS_SQL),
    ("rapid", rules_sql.RAPID_MOVEMENT_ALERTS_SQL),
    ("rapid_any_leg", rules_sql.RAPID_MOVEMENT_ANY_LEG_ALERTS_SQL),
    ("dormant", rules_sql.DORMANT_ALERTS_SQL),
    ("effective_status", rules_sql.EFFECTIVE_STATUS_SQL),
    ("suspensions", rules_sql.ACCOUNT_SUSPENSION_SQL),
    ("risk_updates", rules_sql.CUSTOMER_RISK_UPDATE_SQL),
]


@pytest.mark.parametrize("method,sql", CASES, ids=[c[0] for c in CASES])
def test_rule_matches_sql_statement(run, sf001, method, sql):
    assert_matches_sql(getattr(run, method)(), sql, sf001)


@pytest.mark.parametrize("method,sql", CASES, ids=[c[0] for c in CASES])
def test_rule_on_odd_rows(spark, odd, method, sql):
    assert_matches_sql(getattr(_run(spark, odd), method)(), sql, odd)
