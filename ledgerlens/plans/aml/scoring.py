"""One scoring run over the whole feed: every rule, then the tables the rules change.

Outputs, each written under one folder:

* ``alerts``: the union of the six rules, keyed by a deterministic
  ``alert_id`` (same rule and trigger give the same id on every run), upserted
  by id and partitioned by alert month so a rerun rewrites only the months
  it touches and never duplicates an alert;
* ``effective_status``: final status of every transaction;
* ``account_status``: accounts with suspensions applied;
* ``customer_risk``: risk scores raised by structuring alerts.

The screened feed (distinct transactions with owners and statuses) is
checkpointed once and read by every rule, which keeps each rule's plan small
and the feed from being de-duplicated six times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ...operators.tables import overwrite_table
from ...session import default_output
from .rules import ALERT_COLUMNS, AmlRun, alert_id, customer_risk_updates, stored_rules_over


def score_and_write(run: AmlRun, out_dir: str) -> DataFrame:
    spark = run.screened.sparkSession
    alerts = run.described_alerts().withColumn("alert_month", F.date_format("alert_ts", "yyyy-MM"))
    # Ids follow from the other columns and hardly compress, so they are made after the shuffle.
    by_month = alerts.drop("alert_id").hint("rebalance", "alert_month").withColumn("alert_id", alert_id(F.col("alert_type"), F.col("trigger_txn_id")))
    # The run judges the whole feed, so alerts that no longer hold must go.
    overwrite_table(by_month.select(*alerts.columns), out_dir + "/alerts", ["alert_month"], clustered=False)
    overwrite_table(run.effective_status(), out_dir + "/effective_status")
    overwrite_table(run.suspensions(), out_dir + "/account_status")
    overwrite_table(customer_risk_updates(run.findings.structuring(), run.customers), out_dir + "/customer_risk")
    return spark.read.parquet(out_dir + "/alerts").select(*ALERT_COLUMNS)


def run_alert_scoring(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the whole feed, write all outputs and return the alert table."""
    return score_and_write(stored_rules_over(spark, base_dir), out_dir or default_output(spark, "aml_scoring", base_dir))
