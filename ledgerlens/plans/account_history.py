"""What the audit log says about an account's status at an earlier time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.documents import json_fields
from ..sources.tables import Bank


def status_periods(accounts: DataFrame, audit: DataFrame) -> DataFrame:
    """The status of every account over all time, in periods that end where the next begins.

    From a logged change on, an account has the latest new status.  Before the first one
    it has the old status of the next change that names one, and the stored status if
    none does.  A deleted account counts as closed.  Returns ``account_no``, ``from_ts``
    (null: since ever), ``until_ts`` (null: until today), ``account_status`` and ``log_id``,
    the change that says so (null: the stored status).
    """
    new_status = F.when(F.col("operation") == "DELETE", F.lit("CLOSED")).otherwise(F.element_at(json_fields("new_values"), F.lit("status")))
    logged = audit.filter(F.col("table_name") == "Account").select(
        "record_id", "log_id", F.col("logged_at").alias("from_ts"), new_status.alias("new"),
        F.element_at(json_fields("old_values"), F.lit("status")).alias("old"))
    # Changes logged at one instant count as one: the last new status, and the first old one.
    changes = logged.filter("new is not null or old is not null").groupBy("record_id", "from_ts").agg(
        F.max(F.when(F.col("new").isNotNull(), F.struct("log_id", F.col("new").alias("status")))).alias("new"),
        F.min(F.when(F.col("old").isNotNull(), F.struct("log_id", F.col("old").alias("status")))).alias("old"))
    stored = accounts.select("account_no", F.col("account_no").cast("string").alias("record_id"), F.col("status").alias("stored"))
    since_ever = stored.select("record_id", F.lit(None).cast("timestamp").alias("from_ts"),
                               *[F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in ("new", "old")])
    in_order = Window.partitionBy("record_id").orderBy(F.asc_nulls_first("from_ts"))
    known = F.coalesce(F.last("new", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)),
                       F.first("old", ignorenulls=True).over(in_order.rowsBetween(1, Window.unboundedFollowing)))
    periods = since_ever.unionByName(changes).select("record_id", "from_ts", F.lead("from_ts").over(in_order).alias("until_ts"), known.alias("known"))
    return periods.join(stored, "record_id").select(
        "account_no", "from_ts", "until_ts", F.coalesce("known.status", "stored").alias("account_status"), "known.log_id")


def inactive_account_outflows(txns: DataFrame, accounts: DataFrame, audit: DataFrame) -> DataFrame:
    """Transactions whose sending account was not active at their time.

    ``txns`` are distinct transactions; blocked and failed ones moved nothing and don't count.
    """
    sent = txns.filter(~F.col("transaction_status").isin("BLOCKED", "FAILED"))
    inactive = status_periods(accounts, audit).filter("account_status <> 'ACTIVE'")
    at = F.col("transaction_timestamp")
    within = ((F.col("from_account_no") == F.col("account_no")) & (F.col("from_ts").isNull() | (at >= F.col("from_ts")))
              & (F.col("until_ts").isNull() | (at < F.col("until_ts"))))
    return sent.join(inactive, within).select("transaction_id", "from_account_no", "amount", "transaction_timestamp", "account_status", "log_id")


def run_inactive_account_outflows(spark, base_dir: str) -> DataFrame:
    """Money that left frozen, suspended or closed accounts, over the whole feed."""
    b = Bank(spark, base_dir)
    return inactive_account_outflows(b.transactions, b.bank_account, b.audit_trail)
