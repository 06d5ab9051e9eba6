"""Reports that analysts and compliance officers work from: cases, outcomes, exposure, cash and statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import SEVERITY_ORDER, severity_rank
from ..operators.tables import overwrite_table
from ..session import default_output
from ..sources.tables import Bank
from .aml.rules import account_owners
from .aml.scoring import run_alert_scoring
from .changes import RESOLVING_STATUSES, merge_triage

CASH_REPORT_MIN = 1_000_000  # rupees in one month, the sum of an owner's accounts


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("decimal(25,2)")


def alert_cases(alerts: DataFrame, txns: DataFrame) -> DataFrame:
    """One case per customer, rule and day of the alerts, with the worst severity and the money that set them off."""
    amounts = txns.select(F.col("transaction_id").alias("trigger_txn_id"), F.col("amount").alias("moved"))
    worst = F.element_at(F.array(*map(F.lit, SEVERITY_ORDER)), F.min(severity_rank("severity")))
    return alerts.join(amounts, "trigger_txn_id", "left").groupBy("customer_id", "alert_type", F.to_date("alert_ts").alias("case_date")).agg(
        worst.alias("severity"), F.count("*").alias("alert_count"), F.min("alert_ts").alias("first_alert_ts"), F.max("alert_ts").alias("last_alert_ts"),
        F.array_sort(F.collect_list("trigger_txn_id")).alias("trigger_txn_ids"), _money(F.sum("moved")).alias("total_amount"))


def alert_outcomes(alerts: DataFrame, triage: DataFrame) -> DataFrame:
    """Per rule and month of the alerts: how many are pending, real and false alarms, and the mean days until they were closed."""
    judged = merge_triage(alerts, triage)
    status, closed = F.col("status"), F.col("status").isin(*RESOLVING_STATUSES)
    counts = judged.groupBy("alert_type", F.date_format("alert_timestamp", "yyyy-MM").alias("year_month")).agg(
        F.count("*").alias("alert_count"), F.count_if(status.isin("OPEN", "UNDER_REVIEW")).alias("pending_count"),
        F.count_if(status == "RESOLVED").alias("resolved_count"), F.count_if(status == "FALSE_POSITIVE").alias("false_positive_count"),
        F.avg(F.when(closed, F.datediff("resolved_at", "alert_timestamp"))).alias("avg_days_to_resolve"))
    rate = F.try_divide(F.col("false_positive_count"), F.col("resolved_count") + F.col("false_positive_count"))
    return counts.select("alert_type", "year_month", "alert_count", "pending_count", "resolved_count", "false_positive_count",
                         rate.alias("false_positive_rate"), "avg_days_to_resolve")


def watchlist_exposure(txns: DataFrame, accounts: DataFrame, customers: DataFrame, watchlist: DataFrame) -> DataFrame:
    """What each customer paid to and got from each watch-listed account of somebody else.

    An account is listed by its number or by its owner's PAN.  Listed numbers may belong to other banks.
    """
    entry = F.trim("entity_value")
    numbers = watchlist.filter("entity_type = 'ACCOUNT'").select(entry.alias("entry"), entry.try_cast("bigint").alias("listed_account_no"))
    numbers = numbers.filter(F.col("listed_account_no").cast("string") == F.col("entry")).select("listed_account_no")
    owners = account_owners(accounts, customers, watchlist)
    listed = numbers.union(owners.filter("pan_listed").select("account_no")).distinct().join(
        accounts.select(F.col("account_no").alias("listed_account_no"), F.col("customer_id").alias("listed_owner")), "listed_account_no", "left")
    moved = txns.filter("transaction_status = 'COMPLETED' and from_account_no is not null and to_account_no is not null")
    sides = [moved.select(F.col(mine).alias("account_no"), F.col(other).alias("listed_account_no"), "transaction_timestamp",
                          (F.col("amount") if mine == "from_account_no" else F.lit(None)).cast("decimal(15,2)").alias("sent"),
                          (F.col("amount") if mine == "to_account_no" else F.lit(None)).cast("decimal(15,2)").alias("received")).join(listed, "listed_account_no")
             for mine, other in (("from_account_no", "to_account_no"), ("to_account_no", "from_account_no"))]
    dealings = sides[0].unionByName(sides[1]).join(owners.select("account_no", "customer_id"), "account_no")
    return dealings.filter("listed_owner is null or listed_owner <> customer_id").groupBy("customer_id", "listed_account_no").agg(
        F.count("*").alias("txn_count"), _money(F.sum("sent")).alias("total_sent"), _money(F.sum("received")).alias("total_received"),
        F.min("transaction_timestamp").alias("first_at"), F.max("transaction_timestamp").alias("last_at"))


def cash_report(txns: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Cash that each customer brought and took per month over all accounts, and whether either sum must be reported."""
    cash = txns.filter((F.col("transaction_status") == "COMPLETED") & (F.col("from_account_no").isNull() != F.col("to_account_no").isNull()))
    deposit = F.col("from_account_no").isNull()
    sums = cash.withColumn("account_no", F.coalesce("from_account_no", "to_account_no")).join(accounts.select("account_no", "customer_id"), "account_no").groupBy(
        "customer_id", F.date_format("transaction_timestamp", "yyyy-MM").alias("year_month")).agg(
        F.count_if(deposit).alias("deposit_count"), _money(F.sum(F.when(deposit, F.col("amount")))).alias("cash_in"),
        F.count_if(~deposit).alias("withdrawal_count"), _money(F.sum(F.when(~deposit, F.col("amount")))).alias("cash_out"))
    return sums.join(customers.select("customer_id", "full_name", "pan_number"), "customer_id", "left").select(
        "customer_id", "year_month", "full_name", "pan_number", "deposit_count", "cash_in", "withdrawal_count", "cash_out",
        F.when(F.greatest("cash_in", "cash_out") >= CASH_REPORT_MIN, 1).otherwise(0).alias("reportable"))


def account_movements(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Completed transactions once for each known account that they touch, with the money in and out."""
    money = lambda side: F.when(F.col(side) == F.col("account_no"), F.col("amount")).otherwise(0).cast("decimal(15,2)")
    touched = F.array_distinct(F.array_compact(F.array("from_account_no", "to_account_no")))
    return txns.filter("transaction_status = 'COMPLETED'").withColumn("account_no", F.explode(touched)).join(accounts.select("account_no"), "account_no").select(
        "account_no", "transaction_id", "transaction_timestamp", money("to_account_no").alias("amount_in"), money("from_account_no").alias("amount_out"))


def monthly_statements(txns: DataFrame, accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Opening balance, money in and out and closing balance of every account for every month of the feed.

    The stored balance closes the last month, and earlier ones follow by undoing what came after.
    ``txns`` give the months, so copies do no harm; the money comes from the stored ``lines``.
    """
    month = F.trunc("transaction_timestamp", "month")
    months = txns.filter("transaction_status = 'COMPLETED'").agg(F.min(month).alias("first"), F.max(month).alias("last")).filter("first is not null").select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    sums = lines.groupBy("account_no", month.alias("month")).agg(
        F.sum("amount_in").alias("total_in"), F.sum("amount_out").alias("total_out"), F.count("*").alias("txn_count"))
    calendar = months.agg(F.sort_array(F.collect_list("month")).alias("months"))
    every = accounts.select("account_no", "balance").join(calendar).select("account_no", "balance", F.explode("months").alias("month"))
    later = Window.partitionBy("account_no").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    rows = every.join(sums, ["account_no", "month"], "left").fillna(0, ["txn_count"]).select(
        "account_no", "balance", "month", "txn_count", _money(F.col("total_in")).alias("total_in"), _money(F.col("total_out")).alias("total_out"))
    closing = F.col("balance") - F.coalesce(F.sum(F.col("total_in") - F.col("total_out")).over(later), F.lit(0))
    return rows.withColumn("closing_balance", closing.cast("decimal(25,2)")).select(
        "account_no", F.date_format("month", "yyyy-MM").alias("year_month"),
        (F.col("closing_balance") - F.col("total_in") + F.col("total_out")).cast("decimal(25,2)").alias("opening_balance"),
        "total_in", "total_out", "closing_balance", "txn_count")


def statement_lines(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every transaction of every account, by time and id, with the balance after it.

    Balances run within a day and start from the sums of whole days, so a busy account is spread over its days.
    """
    lines = account_movements(txns, accounts).withColumn("day", F.to_date("transaction_timestamp")).withColumn("net", F.col("amount_in") - F.col("amount_out"))
    later = Window.partitionBy("account_no").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    days = lines.groupBy("account_no", "day").agg(F.sum("net").alias("net")).join(accounts.select("account_no", "balance"), "account_no").select(
        "account_no", "day", (F.col("balance") - F.sum("net").over(later)).alias("before_day"))
    so_far = Window.partitionBy("account_no", "day").orderBy("transaction_timestamp", "transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    return lines.withColumn("run", F.sum("net").over(so_far)).join(days, ["account_no", "day"]).select(
        "account_no", "transaction_id", "transaction_timestamp", "amount_in", "amount_out",
        (F.col("before_day") + F.col("run")).cast("decimal(25,2)").alias("balance_after"), F.date_format("day", "yyyy-MM").alias("year_month"))


# --------------------------------------------------------------------------------------
# Jobs


def run_aml_case_build(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the feed, fold the alerts into cases and replace the case table."""
    out_dir = out_dir or default_output(spark, "aml_cases", base_dir)
    overwrite_table(alert_cases(run_alert_scoring(spark, base_dir), Bank(spark, base_dir).transactions), out_dir)
    return spark.read.parquet(out_dir)


def run_alert_outcome_report(spark, base_dir: str) -> DataFrame:
    """Outcomes of all stored alerts."""
    b = Bank(spark, base_dir)
    return alert_outcomes(b.aml_alert, b.alert_triage)


def run_watchlist_exposure(spark, base_dir: str) -> DataFrame:
    """Dealings with watch-listed accounts over the whole feed."""
    b = Bank(spark, base_dir)
    return watchlist_exposure(b.transactions, b.bank_account, b.account_holder, b.watchlist)


def run_cash_transaction_report(spark, base_dir: str) -> DataFrame:
    """Monthly cash of all customers."""
    b = Bank(spark, base_dir)
    return cash_report(b.transactions, b.bank_account, b.account_holder)


def run_account_monthly_statement(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statements of all accounts; replaces the table of their lines."""
    b = Bank(spark, base_dir)
    out_dir = out_dir or default_output(spark, "statement_lines", base_dir)
    lines = statement_lines(b.transactions, b.bank_account)
    overwrite_table(lines, out_dir, ["year_month"])
    return monthly_statements(b.txn_log, b.bank_account, spark.read.schema(lines.schema).parquet(out_dir))
