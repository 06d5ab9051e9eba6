"""Operational reports: account listings, alert queues, dashboards and lookups.

Listings that number rows over the whole table use ``dense_key`` (a
range-partitioned sort with per-partition offsets) rather than a window
without partition keys, which would pull every row into one task.  Top-k
listings use ``orderBy().limit(k)``, which Spark plans as a per-partition
top-k followed by a merge of k rows per partition; per-group top-k uses a
``row_number`` filter, which Spark pre-limits on the map side
(``WindowGroupLimit``) so a hot customer sends at most k rows per partition
through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import severity_rank
from ..operators.keys import dense_key
from ..sources.tables import Bank, distinct_transactions


def _touches_by_customer(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """(customer_id, transaction) pairs, each once: the transaction sends from or pays to one of the customer's accounts."""
    touched = txns.withColumn(
        "_acct",
        F.explode(F.array_distinct(F.filter(F.array("from_account_no", "to_account_no"), lambda a: a.isNotNull()))),
    )
    owners = accounts.select(F.col("account_no").alias("_acct"), "customer_id")
    pair = ["customer_id", "transaction_id"]
    return touched.join(owners, "_acct").drop("_acct").repartition(*pair).dropDuplicates(pair)  # dealt out before they are sorted


def _normalised_txn_columns() -> list:
    return [
        "transaction_id", "from_account_no", "to_account_no", "amount",
        F.coalesce(F.col("transaction_type"), F.lit("TRANSFER")).alias("transaction_type"),
        F.trim(F.col("transaction_status")).alias("transaction_status"),
        "transaction_timestamp",
        F.coalesce(F.col("remarks"), F.lit("")).alias("remarks"),
    ]


def customer_accounts_report(accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Accounts of every customer with branch name, newest first per customer."""
    w = Window.partitionBy("customer_id").orderBy(F.col("created_at").desc(), F.col("account_no").asc())
    return accounts.join(branches.select("branch_id", "branch_name", "ifsc_code"), "branch_id").select(
        "customer_id", "account_no", "account_type", "balance", "status", "branch_name", "ifsc_code",
        F.row_number().over(w).cast("int").alias("position"),
    )


def account_summary_view(accounts: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Each account with its owner's name and its branch."""
    return (
        accounts.join(customers.select("customer_id", F.col("full_name").alias("customer_name")), "customer_id")
        .join(branches.select("branch_id", "branch_name", "ifsc_code"), "branch_id")
        .select("account_no", "account_type", "balance", "status", "daily_limit", "customer_name",
                "customer_id", "branch_name", "ifsc_code")
    )


def accounts_with_owner(accounts: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """All accounts with owner name, owner PAN and branch, newest first."""
    joined = (
        accounts.join(customers.select("customer_id", F.col("full_name").alias("customer_name"),
                                       F.col("pan_number").alias("customer_pan")), "customer_id")
        .join(branches.select("branch_id", "branch_name"), "branch_id")
        .select("account_no", "account_type", "balance", "status", "daily_limit", "created_at",
                "customer_id", "customer_name", "customer_pan", "branch_name")
    )
    return dense_key(joined, [F.col("created_at").desc(), F.col("account_no").asc()], "position")


def branch_list(branches: DataFrame) -> DataFrame:
    """All branches ordered by name (byte order), ties by id.  The branch table has a fixed size."""
    w = Window.orderBy(F.col("branch_name").asc(), F.col("branch_id").asc())
    return branches.select("branch_id", "branch_name", "ifsc_code", "city", "state",
                           F.row_number().over(w).cast("int").alias("position"))


def customer_risk_monitor(customers: DataFrame, branches: DataFrame, accounts: DataFrame,
                          alerts: DataFrame) -> DataFrame:
    """Every customer with branch, account count and alert count, riskiest first.

    Accounts and alerts are counted per customer before joining, so the join
    never fans out.
    """
    n_acc = accounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("account_count"))
    n_alert = alerts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("alert_count"))
    joined = (
        customers.join(branches.select("branch_id", "branch_name"), "branch_id", "left")
        .join(n_acc, "customer_id", "left").join(n_alert, "customer_id", "left")
        .select("customer_id", "full_name", "risk_score", "is_flagged", "branch_name",
                F.coalesce("account_count", F.lit(0)).cast("bigint").alias("account_count"),
                F.coalesce("alert_count", F.lit(0)).cast("bigint").alias("alert_count"), "created_at")
    )
    keyed = dense_key(joined, [F.col("risk_score").desc(), F.col("created_at").desc(),
                               F.col("customer_id").asc()], "position")
    return keyed.drop("created_at")


def dashboard_counters(alerts: DataFrame, customers: DataFrame, txns: DataFrame,
                       accounts: DataFrame) -> DataFrame:
    """The eight manager dashboard counters in one row (one aggregate pass per table)."""
    names = ["open_alerts", "crit_alerts", "flagged_custs", "blocked_txns", "total_txns",
             "total_customers", "total_accounts", "active_accounts"]

    def part(df: DataFrame, **aggs) -> DataFrame:
        exprs = [aggs[n].alias(n) if n in aggs else F.lit(None).cast("bigint").alias(n) for n in names]
        return df.agg(*exprs)

    is_open = F.col("status") == "OPEN"
    rows = (
        part(alerts, open_alerts=F.count_if(is_open),
             crit_alerts=F.count_if(is_open & (F.col("severity") == "CRITICAL")))
        .unionByName(part(customers, flagged_custs=F.count_if(F.col("is_flagged") == 1),
                          total_customers=F.count(F.lit(1))))
        .unionByName(part(txns, blocked_txns=F.count_if(F.col("transaction_status") == "BLOCKED"),
                          total_txns=F.count(F.lit(1))))
        .unionByName(part(accounts, total_accounts=F.count(F.lit(1)),
                          active_accounts=F.count_if(F.col("status") == "ACTIVE")))
    )
    return rows.agg(*[F.coalesce(F.max(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def _with_customers(alerts: DataFrame, customers: DataFrame) -> DataFrame:
    return alerts.join(customers.select("customer_id", F.col("full_name").alias("customer_name"), "pan_number", "risk_score"), "customer_id")


def _with_transactions(alerts: DataFrame, txn_log: DataFrame) -> DataFrame:
    """The alerts with their transactions; copies are removed among the transactions of these alerts only."""
    wanted = txn_log.join(alerts.select("transaction_id").distinct(), "transaction_id", "left_semi")
    return alerts.join(distinct_transactions(wanted).select("transaction_id", "amount", "transaction_type", "transaction_timestamp"), "transaction_id", "left")


def _urgency():
    return [severity_rank("severity").asc(), F.col("alert_timestamp").desc(), F.col("alert_no").desc()]


def alert_queue(alerts: DataFrame, customers: DataFrame, txn_log: DataFrame, limit: int = 100) -> DataFrame:
    """The most urgent alerts (any status) with customer and transaction details."""
    top = _with_transactions(_with_customers(alerts, customers).orderBy(*_urgency()).limit(limit), txn_log)
    w = Window.orderBy(*_urgency())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "alert_no", "transaction_id", "customer_id",
        "alert_type", "severity", "status", "alert_timestamp", "customer_name", "pan_number", "risk_score",
        "amount", "transaction_type",
    )


def open_alerts_view(alerts: DataFrame, customers: DataFrame, txn_log: DataFrame) -> DataFrame:
    """Open alerts with customer details and the linked transaction, ranked by severity then recency."""
    joined = _with_transactions(_with_customers(alerts.filter(F.col("status") == "OPEN"), customers), txn_log).select(
        "alert_no", "alert_type", "severity", "description", "alert_timestamp", "customer_name", "pan_number",
        "risk_score", "amount", "transaction_type", "transaction_timestamp",
    )
    return dense_key(joined, _urgency(), "sort_rank")


def latest_transactions(txn_log: DataFrame, limit: int) -> DataFrame:
    """The latest transactions of the feed, each once.

    Copies are removed among the latest rows only.  More rows are taken as long as
    copies leave too few transactions.
    """
    order = [F.col("transaction_timestamp").desc(), F.col("transaction_id").desc()]
    taken = 2 * limit
    while True:
        ids = txn_log.select("transaction_timestamp", "transaction_id").orderBy(*order).limit(taken)
        rows, transactions = ids.agg(F.count("*"), F.count_distinct("transaction_id")).first()
        if transactions >= limit or rows < taken:
            return distinct_transactions(txn_log.orderBy(*order).limit(taken)).orderBy(*order).limit(limit)
        taken *= 4


def transactions_with_parties(txn_log: DataFrame, accounts: DataFrame, customers: DataFrame,
                              limit: int = 100) -> DataFrame:
    """The latest transactions with sender and receiver names (names joined after the top-k)."""
    order = [F.col("transaction_timestamp").desc(), F.col("transaction_id").desc()]
    top = latest_transactions(txn_log, limit)
    names = accounts.join(customers.select("customer_id", "full_name"), "customer_id").select("account_no", "full_name")
    fr = names.select(F.col("account_no").alias("from_account_no"), F.col("full_name").alias("from_name"))
    to = names.select(F.col("account_no").alias("to_account_no"), F.col("full_name").alias("to_name"))
    return top.join(fr, "from_account_no", "left").join(to, "to_account_no", "left").select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "transaction_id", "from_account_no", "to_account_no", "amount", "transaction_type", "transaction_status",
        "transaction_timestamp", "from_name", "to_name",
    )


def audit_trail_report(audit: DataFrame, staff: DataFrame, limit: int = 100) -> DataFrame:
    """The latest audit entries with the acting employee's name."""
    order = [F.col("logged_at").desc(), F.col("log_id").desc()]
    top = audit.orderBy(*order).limit(limit)
    emp = staff.select(F.col("employee_id").alias("changed_by"), F.col("name").alias("employee_name"))
    return top.join(emp, "changed_by", "left").select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "log_id", "table_name", "operation", "record_id", "changed_by", "employee_name", "old_values",
        "new_values", "logged_at",
    )


def transaction_lookup(txns: DataFrame, transaction_id: int) -> DataFrame:
    """One transaction in normalised form (type defaults to TRANSFER, remarks to empty text)."""
    return txns.filter(F.col("transaction_id") == F.lit(transaction_id)).select(*_normalised_txn_columns())


def customer_transactions_latest(txns: DataFrame, accounts: DataFrame, limit: int = 100) -> DataFrame:
    """For every customer, the latest transactions touching any of their accounts."""
    touched = _touches_by_customer(txns, accounts)
    w = Window.partitionBy("customer_id").orderBy(F.col("transaction_timestamp").desc(),
                                                  F.col("transaction_id").desc())
    ranked = touched.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= limit)
    return ranked.select("customer_id", *_normalised_txn_columns(), "position")


def customer_360(customer_id: str, customers: DataFrame, accounts: DataFrame, alerts: DataFrame,
                 txns: DataFrame, n_alerts: int = 20, n_txns: int = 30) -> DataFrame:
    """One customer's accounts, latest alerts and latest transactions, tagged by part."""
    me = customers.filter(F.col("customer_id") == F.lit(customer_id)).select("customer_id")
    my_accounts = accounts.join(me, "customer_id", "left_semi")
    part_acc = my_accounts.select(F.lit("account").alias("part"), F.col("account_no").alias("ref"),
                                  F.col("created_at").alias("ts"))
    my_alerts = alerts.join(me, "customer_id", "left_semi")
    part_alert = (my_alerts.orderBy(F.col("alert_timestamp").desc(), F.col("alert_no").desc()).limit(n_alerts)
                  .select(F.lit("alert").alias("part"), F.col("alert_no").alias("ref"),
                          F.col("alert_timestamp").alias("ts")))
    mine = F.broadcast(my_accounts.select("account_no"))  # one customer's accounts are few
    touched = txns.select("transaction_timestamp", "transaction_id", F.explode(F.array("from_account_no", "to_account_no")).alias("account_no")).join(mine, "account_no")
    part_txn = (latest_transactions(touched, n_txns)
                .select(F.lit("transaction").alias("part"), F.col("transaction_id").alias("ref"),
                        F.col("transaction_timestamp").alias("ts")))
    return part_acc.unionByName(part_alert).unionByName(part_txn)


# --------------------------------------------------------------------------------------
# Jobs over a folder of operational tables

DEFAULT_LOOKUP_TRANSACTION = 1000
DEFAULT_360_CUSTOMER = "payrollcorp0"


def run_customer_accounts_report(spark, base_dir: str) -> DataFrame:
    b = Bank(spark, base_dir)
    return customer_accounts_report(b.bank_account, b.branch_office)


def run_account_summary_view(spark, base_dir: str) -> DataFrame:
    b = Bank(spark, base_dir)
    return account_summary_view(b.bank_account, b.account_holder, b.branch_office)


def run_accounts_with_owner(spark, base_dir: str) -> DataFrame:
    b = Bank(spark, base_dir)
    return accounts_with_owner(b.bank_account, b.account_holder, b.branch_office)


def run_branch_list(spark, base_dir: str) -> DataFrame:
    return branch_list(Bank(spark, base_dir).branch_office)


def run_customer_risk_monitor(spark, base_dir: str) -> DataFrame:
    b = Bank(spark, base_dir)
    return customer_risk_monitor(b.account_holder, b.branch_office, b.bank_account, b.aml_alert)


def run_dashboard_counters(spark, base_dir: str) -> DataFrame:
    b = Bank(spark, base_dir)
    return dashboard_counters(b.aml_alert, b.account_holder, b.transactions, b.bank_account)


def run_alert_queue(spark, base_dir: str) -> DataFrame:
    b = Bank(spark, base_dir)
    return alert_queue(b.aml_alert, b.account_holder, b.txn_log)


def run_open_alerts_view(spark, base_dir: str) -> DataFrame:
    b = Bank(spark, base_dir)
    return open_alerts_view(b.aml_alert, b.account_holder, b.txn_log)


def run_transactions_with_parties(spark, base_dir: str) -> DataFrame:
    b = Bank(spark, base_dir)
    return transactions_with_parties(b.txn_log, b.bank_account, b.account_holder)


def run_audit_trail_report(spark, base_dir: str) -> DataFrame:
    b = Bank(spark, base_dir)
    return audit_trail_report(b.audit_trail, b.staff)


def run_transaction_lookup(spark, base_dir: str, transaction_id: int = DEFAULT_LOOKUP_TRANSACTION) -> DataFrame:
    return transaction_lookup(Bank(spark, base_dir).transactions, transaction_id)


def run_customer_transactions_latest(spark, base_dir: str) -> DataFrame:
    b = Bank(spark, base_dir)
    return customer_transactions_latest(b.txn_log, b.bank_account)


def run_customer_360(spark, base_dir: str, customer_id: str = DEFAULT_360_CUSTOMER) -> DataFrame:
    b = Bank(spark, base_dir)
    return customer_360(customer_id, b.account_holder, b.bank_account, b.aml_alert, b.txn_log)
