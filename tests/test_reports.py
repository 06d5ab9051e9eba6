import pytest

from ledgerlens.plans import reports, reports_sql

from .oracle import assert_matches_sql

CASES = [
    (reports.run_customer_accounts_report, reports_sql.CUSTOMER_ACCOUNTS_REPORT_SQL),
    (reports.run_account_summary_view, reports_sql.ACCOUNT_SUMMARY_VIEW_SQL),
    (reports.run_accounts_with_owner, reports_sql.ACCOUNTS_WITH_OWNER_SQL),
    (reports.run_branch_list, reports_sql.BRANCH_LIST_SQL),
    (reports.run_customer_risk_monitor, reports_sql.CUSTOMER_RISK_MONITOR_SQL),
    (reports.run_dashboard_counters, reports_sql.DASHBOARD_COUNTERS_SQL),
    (reports.run_alert_queue, reports_sql.ALERT_QUEUE_SQL),
    (reports.run_open_alerts_view, reports_sql.OPEN_ALERTS_VIEW_SQL),
    (reports.run_transactions_with_parties, reports_sql.TRANSACTIONS_WITH_PARTIES_SQL),
    (reports.run_audit_trail_report, reports_sql.AUDIT_TRAIL_REPORT_SQL),
    (reports.run_transaction_lookup, reports_sql.TRANSACTION_LOOKUP_SQL),
    (reports.run_customer_transactions_latest, reports_sql.CUSTOMER_TRANSACTIONS_LATEST_SQL),
    (reports.run_customer_360, reports_sql.CUSTOMER_360_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_statement(spark, sf001, job, sql):
    assert assert_matches_sql(job(spark, sf001), sql, sf001) > 0


def test_reports_on_odd_rows(spark, odd):
    for job, sql in CASES:
        assert_matches_sql(job(spark, odd), sql, odd)


def test_unknown_keys_give_no_rows(spark, sf001):
    from ledgerlens.sources.tables import Bank
    b = Bank(spark, sf001)
    picture = reports.customer_360("no-such-customer", b.account_holder, b.bank_account, b.aml_alert, b.transactions)
    assert picture.count() == 0
    assert reports.transaction_lookup(b.transactions, -42).count() == 0
    assert reports.run_transaction_lookup(spark, sf001, transaction_id=1000).count() == 1
