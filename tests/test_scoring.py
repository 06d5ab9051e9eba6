from ledgerlens.plans.aml import rules, rules_sql, scoring

from .oracle import assert_matches_sql


def test_scoring_writes_alerts_once(spark, sf001, tmp_path):
    out = str(tmp_path / "scoring")
    first = scoring.run_alert_scoring(spark, sf001, out_dir=out)
    n = assert_matches_sql(first, rules_sql.ALERT_SCORING_SQL, sf001)
    again = scoring.run_alert_scoring(spark, sf001, out_dir=out)
    assert again.count() == n
    assert again.select("alert_id").distinct().count() == n
    for name in ("effective_status", "account_status", "customer_risk"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0


def test_alerts_of_transfer(spark, sf001):
    assert_matches_sql(rules.run_alerts_of_transfer(spark, sf001), rules_sql.ALERTS_OF_TRANSFER_SQL, sf001)


def test_descriptions_are_filled(spark, sf001):
    from pyspark.sql import functions as F
    described = rules.run_alert_descriptions(spark, sf001)
    assert described.filter(F.col("description").isNull()).count() == 0
    high = described.filter((F.col("alert_type") == "LARGE_TRANSACTION") & (F.col("severity") == "HIGH")).first()
    assert high.description.startswith(f"Account {high.account_no} sent ₹")
    assert "," in high.description.split("₹")[1]


def test_description_rounding_is_half_away_from_zero(spark):
    from decimal import Decimal
    # made-up alert row with a half-rupee amount
    df = spark.createDataFrame([("LARGE_TRANSACTION", "HIGH", 1, 5, Decimal("1234567.50"))],
                               "alert_type string, severity string, trigger_txn_id long, account_no long, "
                               "amount decimal(15,2)")
    text = rules.describe(df).first().description
    assert "₹1,234,568 " in text
