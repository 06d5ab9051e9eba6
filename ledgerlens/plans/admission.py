"""Batch transfer admission: the online transfer endpoint's checks as set operations.

A table of transfer requests goes through the same gates a single request
would: field validation, ownership/status/balance/destination checks against
the account snapshot, the daily limit (admitted in order, a blocked request
not using up the limit) and the blocking AML rules; accepted requests move
balances.  Balance checks use the stored snapshot: running balances across
accounts would couple every account to every other one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import event_micros, is_live
from ..operators.keys import dense_key
from ..operators.sequential import greedy_capacity_fold
from ..operators.tables import append_new, overwrite_table, read_if_exists
from ..session import checkpoint_dir, default_output
from ..sources.tables import Bank
from .aml.rules import CRITICAL_AMOUNT, account_owners


def validate_requests(requests: DataFrame) -> DataFrame:
    """Per request: MISSING_FIELDS, SAME_ACCOUNT or valid."""
    reason = (
        F.when(F.col("from_account_no").isNull() | F.col("to_account_no").isNull() | F.col("amount").isNull()
               | (F.col("amount") <= 0), F.lit("MISSING_FIELDS"))
        .when(F.col("from_account_no") == F.col("to_account_no"), F.lit("SAME_ACCOUNT"))
    )
    return requests.select("request_id", F.when(reason.isNull(), 1).otherwise(0).cast("int").alias("valid"),
                           reason.alias("reason"))


def check_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """For valid requests, the first failing account check (null when all pass)."""
    valid = validate_requests(requests).filter(F.col("valid") == 1).select("request_id")
    req = requests.join(valid, "request_id", "left_semi")
    sender = accounts.select(F.col("account_no").alias("from_account_no"), F.col("customer_id").alias("_owner"),
                             F.col("status").alias("_s_status"), F.col("balance").alias("_s_balance"))
    dest = accounts.select(F.col("account_no").alias("to_account_no"), F.col("status").alias("_d_status"),
                           F.lit(True).alias("_d_found"))
    joined = req.join(sender, "from_account_no", "left").join(dest, "to_account_no", "left")
    reason = (
        F.when(F.col("_owner").isNull() | (F.col("_owner") != F.col("customer_id")), F.lit("NOT_OWNER"))
        .when(F.col("_s_status") != "ACTIVE", F.lit("NOT_ACTIVE"))
        .when(F.col("_s_balance") < F.col("amount"), F.lit("INSUFFICIENT_BALANCE"))
        .when(F.col("_d_found").isNull(), F.lit("DEST_NOT_FOUND"))
        .when(F.col("_d_status") == "CLOSED", F.lit("DEST_CLOSED"))
    )
    return joined.select("request_id", reason.alias("reason"))


def daily_limit_check(requests: DataFrame, accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Per request with a known sender and an amount: same-day live outflow so far and the limit test.

    Requests and transactions are merged into one time line per
    (sender, UTC day); a running sum over transaction rows, with transactions
    ordered before requests at equal times, gives each request the outflow up
    to and including its own timestamp.  No join between the two feeds.
    """
    req = requests.filter(F.col("amount").isNotNull()).join(
        accounts.select(F.col("account_no").alias("from_account_no"), "daily_limit"), "from_account_no")
    req_events = req.select(F.col("from_account_no").alias("acct"), F.to_date("requested_at").alias("day"),
                            event_micros("requested_at").alias("ts_us"), F.lit(1).alias("kind"),
                            F.col("request_id").alias("ev_id"), F.lit(None).cast("decimal(15,2)").alias("spend"),
                            "amount", "daily_limit")
    live = txns.filter(is_live("transaction_status") & F.col("from_account_no").isNotNull()) \
        .join(req.select(F.col("from_account_no")).dropDuplicates(), "from_account_no", "left_semi")
    txn_events = live.select(F.col("from_account_no").alias("acct"), F.to_date("transaction_timestamp").alias("day"),
                             event_micros("transaction_timestamp").alias("ts_us"), F.lit(0).alias("kind"),
                             F.col("transaction_id").alias("ev_id"), F.col("amount").alias("spend"),
                             F.lit(None).cast("decimal(15,2)").alias("amount"),
                             F.lit(None).cast("decimal(15,2)").alias("daily_limit"))
    w = Window.partitionBy("acct", "day").orderBy("ts_us", "kind", "ev_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = req_events.unionByName(txn_events).repartition("acct", "day").withColumn(
        "spent_today", F.coalesce(F.sum("spend").over(w), F.lit(0)).cast("decimal(25,2)"))
    out = merged.filter(F.col("kind") == 1)
    return out.select(
        F.col("ev_id").alias("request_id"), "spent_today", "daily_limit",
        F.when(F.col("spent_today") + F.col("amount") > F.col("daily_limit"), 1).otherwise(0).cast("int")
        .alias("over_limit"),
    )


def sequential_limit_admission(requests: DataFrame, accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Admit each account-day's requests in order; a blocked request does not use up the limit."""
    passed = check_accounts(requests, accounts).filter(F.col("reason").isNull()).select("request_id")
    req = requests.join(passed, "request_id", "left_semi")
    limits = daily_limit_check(req, accounts, txns)
    staged = req.join(limits, "request_id").withColumn("day", F.to_date("requested_at"))
    first = Window.partitionBy("from_account_no", "day").orderBy("requested_at", "request_id")
    staged = staged.withColumn("start", F.first("spent_today").over(first))
    folded = greedy_capacity_fold(staged, ["from_account_no", "day"], ["requested_at"], "request_id", "amount",
                                  "start", "daily_limit")
    return folded.select(
        "request_id",
        F.when(F.col("accepted"), F.lit("ACCEPTED")).otherwise(F.lit("BLOCKED")).alias("decision"),
        F.when(F.col("accepted"), F.lit(None).cast("string")).otherwise(F.lit("DAILY_LIMIT")).alias("reason"),
        "used_before",
    )


def final_decisions(requests: DataFrame, accounts: DataFrame, customers: DataFrame, txns: DataFrame,
                    watchlist: DataFrame) -> DataFrame:
    """Per request: REJECTED (with its check), BLOCKED (DAILY_LIMIT or AML) or ACCEPTED."""
    v = validate_requests(requests).select("request_id", F.col("reason").alias("_v"))
    c = check_accounts(requests, accounts).select("request_id", F.col("reason").alias("_c"))
    s = sequential_limit_admission(requests, accounts, txns).select("request_id", F.col("decision").alias("_s"))
    listed = account_owners(accounts, customers, watchlist).filter(F.col("pan_listed")).select(
        F.col("account_no").alias("from_account_no"), F.lit(True).alias("_listed"))
    joined = (requests.join(v, "request_id", "left").join(c, "request_id", "left").join(s, "request_id", "left")
              .join(listed, "from_account_no", "left"))
    rejected = F.coalesce("_v", "_c")
    aml = (F.col("amount") >= F.lit(CRITICAL_AMOUNT)) | F.coalesce(F.col("_listed"), F.lit(False))
    decision = (F.when(rejected.isNotNull(), F.lit("REJECTED"))
                .when(F.col("_s") == "BLOCKED", F.lit("BLOCKED"))
                .when(aml, F.lit("BLOCKED")).otherwise(F.lit("ACCEPTED")))
    reason = (F.when(rejected.isNotNull(), rejected)
              .when(F.col("_s") == "BLOCKED", F.lit("DAILY_LIMIT"))
              .when(aml, F.lit("AML")))
    return joined.select("request_id", decision.alias("decision"), reason.alias("reason"),
                         F.coalesce("transaction_type", F.lit("TRANSFER")).alias("transaction_type"))


def ledger_balances(accounts: DataFrame, decisions: DataFrame, requests: DataFrame) -> DataFrame:
    """Account balances after applying accepted requests: debit the sender, credit the receiver."""
    accepted = requests.join(decisions.filter(F.col("decision") == "ACCEPTED").select("request_id"), "request_id",
                             "left_semi")
    moves = accepted.select(F.explode(F.array(
        F.struct(F.col("from_account_no").alias("account_no"), (-F.col("amount")).alias("delta")),
        F.struct(F.col("to_account_no").alias("account_no"), F.col("amount").alias("delta")),
    )).alias("m")).select("m.*").groupBy("account_no").agg(F.sum("delta").alias("_moved"))
    joined = accounts.select("account_no", "balance").join(moves, "account_no", "left")
    moved = F.coalesce(F.col("_moved"), F.lit(0))
    return joined.select("account_no", "balance", (F.col("balance") + moved).cast("decimal(25,2)").alias("new_balance"),
                         moved.cast("decimal(25,2)").alias("moved"))


def admission_transactions(requests: DataFrame, decisions: DataFrame, txns: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Transactions recorded for accepted and blocked requests; blocked ones carry the reason in remarks.

    ``earlier`` are transactions that earlier runs recorded; their requests are left out.
    New ids continue after the largest id of the feed and of those, in request order.
    """
    if earlier is not None:
        decisions = decisions.join(earlier.select("request_id"), "request_id", "left_anti")
        txns = txns.select("transaction_id").unionByName(earlier.select("transaction_id"))
    recorded = requests.join(decisions.filter(F.col("decision") != "REJECTED")
                             .select("request_id", "decision", "reason"), "request_id")
    keyed = dense_key(recorded.select("request_id", "from_account_no", "to_account_no", "amount",
                                      F.col("transaction_type").alias("type"), "decision", "reason", "remarks",
                                      "requested_at"), ["request_id"], "_seq")
    top = txns.select(F.coalesce(F.max("transaction_id"), F.lit(0))).scalar()
    return keyed.select(
        (top + F.col("_seq")).cast("bigint").alias("transaction_id"), "request_id", "from_account_no",
        "to_account_no", "amount", F.coalesce("type", F.lit("TRANSFER")).alias("transaction_type"),
        F.when(F.col("decision") == "ACCEPTED", F.lit("COMPLETED")).otherwise(F.lit("BLOCKED"))
        .alias("transaction_status"),
        F.col("requested_at").alias("transaction_timestamp"),
        F.when(F.col("decision") == "BLOCKED", F.concat(F.lit("BLOCKED: "), F.col("reason")))
        .otherwise(F.col("remarks")).alias("remarks"),
        F.lit(0).alias("is_aml_reviewed"),
    )


# --------------------------------------------------------------------------------------
# Jobs


def run_transfer_request_validation(spark, base_dir: str) -> DataFrame:
    return validate_requests(Bank(spark, base_dir).requests)


def run_transfer_account_checks(spark, base_dir: str) -> DataFrame:
    b = Bank(spark, base_dir)
    return check_accounts(b.requests, b.bank_account)


def run_daily_limit_check(spark, base_dir: str) -> DataFrame:
    b = Bank(spark, base_dir)
    return daily_limit_check(b.requests, b.bank_account, b.transactions)


def run_sequential_limit_admission(spark, base_dir: str) -> DataFrame:
    b = Bank(spark, base_dir)
    return sequential_limit_admission(b.requests, b.bank_account, b.transactions)


def run_transfer_final_decision(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decide every request; append the accepted and blocked ones as transactions."""
    b = Bank(spark, base_dir)
    out_dir = out_dir or default_output(spark, "transfer_final_decision", base_dir)
    checkpoint_dir(spark)
    decisions = final_decisions(b.requests, b.bank_account, b.account_holder, b.transactions, b.watchlist).checkpoint(eager=True)
    earlier = read_if_exists(spark, out_dir + "/transactions")
    append_new(admission_transactions(b.requests, decisions, b.transactions, earlier), out_dir + "/transactions", ["request_id"])
    return decisions


def run_ledger_balances(spark, base_dir: str) -> DataFrame:
    b = Bank(spark, base_dir)
    decisions = final_decisions(b.requests, b.bank_account, b.account_holder, b.transactions, b.watchlist)
    return ledger_balances(b.bank_account, decisions, b.requests)


def run_transfer_admission_batch(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decide the batch, record its transactions and the resulting balances; returns the recorded transactions."""
    b = Bank(spark, base_dir)
    out_dir = out_dir or default_output(spark, "transfer_admission", base_dir)
    decisions = final_decisions(b.requests, b.bank_account, b.account_holder, b.transactions, b.watchlist)
    checkpoint_dir(spark)
    decisions = decisions.checkpoint(eager=True)
    recorded = admission_transactions(b.requests, decisions, b.transactions)
    overwrite_table(decisions, out_dir + "/decisions")
    overwrite_table(recorded.withColumn("txn_date", F.to_date("transaction_timestamp")), out_dir + "/transactions",
                    ["txn_date"])
    overwrite_table(ledger_balances(b.bank_account, decisions, b.requests), out_dir + "/balances")
    return spark.read.parquet(out_dir + "/transactions")

