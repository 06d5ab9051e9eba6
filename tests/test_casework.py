import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.plans import casework, casework_sql
from ledgerlens.sources.tables import Bank

from .oracle import assert_matches_sql

CASES = [(casework.run_aml_case_build, casework_sql.AML_CASE_BUILD_SQL), (casework.run_alert_outcome_report, casework_sql.ALERT_OUTCOME_REPORT_SQL),
         (casework.run_watchlist_exposure, casework_sql.WATCHLIST_EXPOSURE_SQL), (casework.run_cash_transaction_report, casework_sql.CASH_TRANSACTION_REPORT_SQL),
         (casework.run_account_monthly_statement, casework_sql.ACCOUNT_MONTHLY_STATEMENT_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reports_match_their_statements(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert assert_matches_sql(job(spark, base), sql, base) > 0


def test_statement_lines_lead_from_one_balance_to_the_next(spark, sf0001, tmp_path):
    for _ in range(2):
        statements = casework.run_account_monthly_statement(spark, sf0001, out_dir=str(tmp_path))
    lines = spark.read.parquet(str(tmp_path))
    assert lines.count() == lines.select("account_no", "transaction_id").distinct().count()
    by_time = Window.partitionBy("account_no").orderBy("transaction_timestamp", "transaction_id")
    step = F.col("balance_after") - F.lag("balance_after").over(by_time)
    assert lines.withColumn("step", step).filter("step <> amount_in - amount_out").count() == 0
    last = lines.groupBy("account_no").agg(F.max_by("balance_after", F.struct("transaction_timestamp", "transaction_id")).alias("last"))
    assert last.join(Bank(spark, sf0001).bank_account, "account_no").filter("last <> balance").count() == 0
    assert statements.agg(F.sum("txn_count")).first()[0] == lines.count()
