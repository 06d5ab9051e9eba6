"""The six anti-money-laundering rules as set-based plans over the whole feed.

Every rule judges a transaction at its own timestamp ``t`` over the rows
timestamped up to ``t`` (equal timestamps included).  A transaction is
*scored* when its sender account exists and the account's owner is a known
customer; unscored rows still appear inside other accounts' windows.

Blocking happens in two steps, as in an online system that runs the rules in
order on each new transfer: the large-amount rule may block the transfer
before the window rules look at it, while the watch-list rule blocks it only
afterwards.  So for other rows the windows use the *effective* status (after
both blocking rules) and for the judged row itself the *provisional* status
(after the large-amount rule only).  The window sums are computed once with
effective statuses and the judged row's own contribution is swapped.

Windows partition by ``(account, time bucket)`` (see ``operators.windows``)
so the hot payroll account never lands in a single task.
"""

from __future__ import annotations

from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ...functions.columns import (
    MICROS_PER_DAY, MICROS_PER_HOUR, event_micros, is_live, pan_key, round_half_up, thousands,
)
from ...operators.joins import asof_latest, join_dealt
from ...operators.windows import deal_by_time, latest_prior, trailing_sums
from ...session import checkpoint_dir

# Thresholds of the rules, in rupees unless stated.
LARGE_AMOUNT = Decimal("1000000")          # HIGH alert at or above
CRITICAL_AMOUNT = Decimal("5000000")       # CRITICAL alert, transfer blocked, account suspended
STRUCTURING_WINDOW_HOURS = 24
STRUCTURING_MIN_COUNT = 3
STRUCTURING_MIN_TOTAL = Decimal("1000000")
STRUCTURING_MAX_SINGLE = Decimal("1000000")  # every transfer strictly below
VELOCITY_MIN_Z = Decimal("3.0")
RAPID_WINDOW_HOURS = 2
RAPID_MIN_INFLOW = Decimal("500000")
RAPID_MIN_RATIO = Decimal("0.80")
DORMANT_MIN_DAYS = 90
DORMANT_MIN_AMOUNT = Decimal("100000")
RISK_STEP = 30
RISK_CAP = 100

# Order in which an online run raises the rules; later rules are "latest".
RULE_ORDER = [
    "LARGE_TRANSACTION", "STRUCTURING", "VELOCITY_SPIKE", "RAPID_MOVEMENT",
    "DORMANT_ACTIVATED", "BLACKLIST_MATCH",
]

ALERT_COLUMNS = [
    "alert_id", "alert_type", "severity", "trigger_txn_id", "transaction_id", "customer_id",
    "account_no", "amount", "alert_ts",
]


def _lit_money(value: Decimal) -> Column:
    return F.lit(value).cast("decimal(15,2)")


# --------------------------------------------------------------------------------------
# Shared inputs


def listed_pans(watchlist: DataFrame) -> DataFrame:
    """Distinct comparison keys of PAN entries on the watch-list."""
    return (
        watchlist.filter(F.col("entity_type") == "PAN")
        .select(pan_key("entity_value").alias("pan_key"))
        .dropDuplicates(["pan_key"])
    )


def account_owners(accounts: DataFrame, customers: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Accounts whose owner is a known customer, with the owner's PAN and its listing."""
    owners = accounts.select("account_no", "customer_id").join(
        customers.select("customer_id", "pan_number"), "customer_id"
    )
    listed = listed_pans(watchlist).withColumn("pan_listed", F.lit(True))
    return (
        owners.withColumn("pan_key", pan_key("pan_number"))
        .join(listed, "pan_key", "left")
        .select("account_no", "customer_id", "pan_number",
                F.coalesce("pan_listed", F.lit(False)).alias("pan_listed"))
    )


def screen_transactions(txns: DataFrame, accounts: DataFrame, customers: DataFrame,
                        watchlist: DataFrame) -> DataFrame:
    """Each transaction with its sender's owner and its provisional and effective status.

    Adds: ``customer_id`` (sender's owner, null when unscored), ``pan_number``,
    ``scored``, ``pan_listed``, ``large`` (scored and >= 50 lakh),
    ``provisional_status``, ``effective_status``, ``ts_us``.
    Transactions that are dealt out by sender already (``movements_by_sender``) are not shuffled again.
    """
    owners = account_owners(accounts, customers, watchlist).withColumnRenamed("account_no", "from_account_no")
    joined = join_dealt(txns, owners, "from_account_no", "left") if "_way" in txns.columns else txns.join(owners, "from_account_no", "left")
    scored = F.col("customer_id").isNotNull()
    large = scored & (F.col("amount") >= _lit_money(CRITICAL_AMOUNT))
    listed = scored & F.col("pan_listed")
    return (
        joined.withColumn("scored", scored)
        .withColumn("pan_listed", F.coalesce(listed, F.lit(False)))
        .withColumn("large", F.coalesce(large, F.lit(False)))
        .withColumn("provisional_status",
                    F.when(F.col("large"), F.lit("BLOCKED")).otherwise(F.col("transaction_status")))
        .withColumn("effective_status",
                    F.when(F.col("large") | F.col("pan_listed"), F.lit("BLOCKED"))
                    .otherwise(F.col("transaction_status")))
        .withColumn("ts_us", event_micros("transaction_timestamp"))
    )


def account_touches(screened: DataFrame) -> DataFrame:
    """One row per (transaction, account it sends from or pays to).

    A transfer between two accounts gives two rows, a self-transfer one row
    with both ``sent`` and ``received`` set.  Accounts of other banks are among
    them: the rules look up accounts for their alerts only, which are few, so
    that the feed is not shuffled for it.
    Adds ``account_no``, ``sent`` and ``received``.
    """
    touched = screened.withColumn(
        "account_no",
        F.explode(F.array_distinct(F.filter(F.array("from_account_no", "to_account_no"), lambda a: a.isNotNull()))),
    )
    return (
        touched.withColumn("sent", F.coalesce(F.col("from_account_no") == F.col("account_no"), F.lit(False)))
        .withColumn("received", F.coalesce(F.col("to_account_no") == F.col("account_no"), F.lit(False)))
    )


# --------------------------------------------------------------------------------------
# Rules


def large_transaction_alerts(screened: DataFrame, least: Decimal = LARGE_AMOUNT) -> DataFrame:
    """Scored transactions of at least ``least``, 10 lakh by default; 50 lakh or more is CRITICAL."""
    return screened.filter(F.col("scored") & (F.col("amount") >= _lit_money(least))).select(
        F.lit("LARGE_TRANSACTION").alias("alert_type"),
        F.when(F.col("large"), F.lit("CRITICAL")).otherwise(F.lit("HIGH")).alias("severity"),
        F.col("transaction_id").alias("trigger_txn_id"),
        F.col("transaction_id"),
        "customer_id",
        F.col("from_account_no").alias("account_no"),
        "amount",
        F.col("transaction_timestamp").alias("alert_ts"),
    )


def blacklist_alerts(screened: DataFrame) -> DataFrame:
    """Scored transactions whose sender's owner has a listed PAN."""
    return screened.filter(F.col("pan_listed")).select(
        F.lit("BLACKLIST_MATCH").alias("alert_type"),
        F.lit("CRITICAL").alias("severity"),
        F.col("transaction_id").alias("trigger_txn_id"),
        F.col("transaction_id"),
        "customer_id",
        F.col("from_account_no").alias("account_no"),
        "pan_number",
        F.col("transaction_timestamp").alias("alert_ts"),
    )


def structuring_alerts(screened: DataFrame, bucket_hours: int = 168, min_total: Decimal = STRUCTURING_MIN_TOTAL,
                       max_single: Decimal = STRUCTURING_MAX_SINGLE) -> DataFrame:
    """Senders whose trailing 24 hours hold 3+ live transfers totalling 10 lakh+, each below 10 lakh.

    Fires again on every later transfer while the condition holds.  "Each
    below 10 lakh" is tested as "no live transfer of 10 lakh or more in the
    frame", an additive count, so the rule needs only linear cumulative
    frames; the largest amount (a reported column) comes from a linear
    rolling maximum in the same pass.
    """
    sent = screened.filter(F.col("scored")).select(
        "transaction_id", "from_account_no", "customer_id", "amount", "ts_us",
        is_live("effective_status").alias("live"), (is_live("provisional_status") & ~is_live("effective_status")).alias("own_swap"))
    live_eff, own_swap = F.col("live"), F.col("own_swap")
    big = F.col("amount") >= _lit_money(max_single)
    frame = STRUCTURING_WINDOW_HOURS * MICROS_PER_HOUR
    bucket = bucket_hours * MICROS_PER_HOUR
    measures = {
        "_cnt": F.when(live_eff, 1).otherwise(0),
        "_sum": F.when(live_eff, F.col("amount")).otherwise(0),
        "_big": F.when(live_eff & big, 1).otherwise(0),
    }
    windowed = trailing_sums(sent, ["from_account_no"], "ts_us", frame, measures, bucket_us=bucket,
                             maxima={"_max": F.when(live_eff, F.col("amount"))})
    txn_count = F.col("_cnt") + F.when(own_swap, 1).otherwise(0)
    total = F.col("_sum") + F.when(own_swap, F.col("amount")).otherwise(0)
    bigs = F.col("_big") + F.when(own_swap & big, 1).otherwise(0)
    judged = windowed.select(
        "*",
        txn_count.cast("bigint").alias("txn_count"),
        total.cast("decimal(25,2)").alias("total_24h"),
        bigs.alias("_bigs"),
    )
    with_max = judged.filter(
        (F.col("txn_count") >= STRUCTURING_MIN_COUNT)
        & (F.col("total_24h") >= F.lit(min_total))
        & (F.col("_bigs") == 0)
    )
    largest = F.greatest(F.col("_max"), F.when(own_swap, F.col("amount")))
    return with_max.select(
        F.lit("STRUCTURING").alias("alert_type"),
        F.lit("CRITICAL").alias("severity"),
        F.col("transaction_id").alias("trigger_txn_id"),
        F.lit(None).cast("bigint").alias("transaction_id"),
        "customer_id",
        F.col("from_account_no").alias("account_no"),
        "txn_count", "total_24h",
        largest.cast("decimal(15,2)").alias("max_single"),
        F.timestamp_micros("ts_us").alias("alert_ts"),
    )


def velocity_alerts(screened: DataFrame, profiles: DataFrame) -> DataFrame:
    """Scored transactions more than three standard deviations above the latest stored profile mean."""
    scored = screened.filter(F.col("scored")).withColumn("txn_date", F.to_date("transaction_timestamp"))
    prof = profiles.select(
        F.col("customer_id").alias("p_customer_id"), F.col("window_end").alias("p_window_end"),
        F.col("avg_txn_amount").alias("profile_avg"), F.col("stddev_txn_amount").alias("profile_std"),
    )
    joined = asof_latest(scored, prof, "customer_id", "p_customer_id", "txn_date", "p_window_end", how="inner")
    z = round_half_up((F.col("amount") - F.col("profile_avg")) / F.col("profile_std"), 4, 38)
    return (
        joined.filter(F.col("profile_std") > 0)
        .withColumn("_z", z)
        .filter(F.col("_z") > F.lit(VELOCITY_MIN_Z))
        .select(
            F.lit("VELOCITY_SPIKE").alias("alert_type"),
            F.lit("HIGH").alias("severity"),
            F.col("transaction_id").alias("trigger_txn_id"),
            F.lit(None).cast("bigint").alias("transaction_id"),
            "customer_id", "amount", "profile_avg", "profile_std",
            F.col("_z").try_cast("decimal(10,4)").alias("z_score"),
            F.col("transaction_timestamp").alias("alert_ts"),
        )
    )


def _rapid_windows(touches: DataFrame, bucket_hours: int) -> DataFrame:
    """Two-hour inflow and outflow of each touched account at each touching transaction."""
    touches = touches.select(
        "transaction_id", "account_no", "amount", "ts_us", "received", "scored",
        (F.col("received") & (F.col("effective_status") == "COMPLETED")).alias("in_eff"), (F.col("sent") & is_live("effective_status")).alias("out_eff"),
        (F.col("received") & (F.col("provisional_status") == "COMPLETED")).alias("in_prov"), (F.col("sent") & is_live("provisional_status")).alias("out_prov"))
    in_eff, out_eff, in_prov, out_prov = map(F.col, ("in_eff", "out_eff", "in_prov", "out_prov"))
    measures = {
        "_in": F.when(in_eff, F.col("amount")).otherwise(0),
        "_out": F.when(out_eff, F.col("amount")).otherwise(0),
        "_out_n": F.when(out_eff, 1).otherwise(0),
    }
    windowed = trailing_sums(touches, ["account_no"], "ts_us", RAPID_WINDOW_HOURS * MICROS_PER_HOUR, measures,
                             bucket_us=bucket_hours * MICROS_PER_HOUR)

    def swap(total: Column, eff: Column, prov: Column) -> Column:
        return (total - F.when(eff, F.col("amount")).otherwise(0) + F.when(prov, F.col("amount")).otherwise(0))

    out_n = F.col("_out_n") - F.when(out_eff, 1).otherwise(0) + F.when(out_prov, 1).otherwise(0)
    inflow = swap(F.col("_in"), in_eff, in_prov).cast("decimal(25,2)")
    outflow = F.when(out_n > 0, swap(F.col("_out"), out_eff, out_prov)).cast("decimal(25,2)")
    return windowed.withColumn("inflow_2h", inflow).withColumn("outflow_2h", outflow)


def _rapid_filter(df: DataFrame, min_inflow: Decimal = RAPID_MIN_INFLOW) -> DataFrame:
    ratio = round_half_up(F.col("outflow_2h") / F.col("inflow_2h"), 2, 38)
    return (
        df.filter((F.col("inflow_2h") >= F.lit(min_inflow)) & F.col("outflow_2h").isNotNull())
        .withColumn("ratio", ratio)
        .filter(F.col("ratio") >= F.lit(RAPID_MIN_RATIO))
    )


def _with_account_owner(judged: DataFrame, accounts: DataFrame) -> DataFrame:
    """The rows of the bank's own accounts, with the owner as ``account_customer_id``."""
    return judged.join(accounts.select("account_no", F.col("customer_id").alias("account_customer_id")), "account_no")


def rapid_movement_alerts(touches: DataFrame, accounts: DataFrame, bucket_hours: int = 168, min_inflow: Decimal = RAPID_MIN_INFLOW) -> DataFrame:
    """Receiving accounts that took 5 lakh+ and sent 80%+ of it out within two hours.

    Judged when a scored transfer arrives at the account.
    """
    judged = _rapid_windows(touches, bucket_hours).filter(F.col("received") & F.col("scored"))
    return _rapid_alerts(_rapid_filter(judged, min_inflow), accounts)


def _rapid_alerts(raised: DataFrame, accounts: DataFrame) -> DataFrame:
    return _with_account_owner(raised, accounts).select(
        F.lit("RAPID_MOVEMENT").alias("alert_type"),
        F.lit("CRITICAL").alias("severity"),
        F.col("transaction_id").alias("trigger_txn_id"),
        F.lit(None).cast("bigint").alias("transaction_id"),
        F.col("account_customer_id").alias("customer_id"),
        "account_no", "inflow_2h", "outflow_2h", "ratio",
        F.timestamp_micros("ts_us").alias("alert_ts"),
    )


def rapid_movement_any_leg_alerts(touches: DataFrame, accounts: DataFrame, customers: DataFrame,
                                  bucket_hours: int = 168) -> DataFrame:
    """The rapid-movement test judged at every transaction touching an account, either side."""
    known = customers.select(F.col("customer_id").alias("account_customer_id"),
                             F.col("customer_id").alias("owner_id"))
    judged = _with_account_owner(_rapid_filter(_rapid_windows(touches, bucket_hours)), accounts)
    return judged.join(known, "account_customer_id", "left").select(
        F.lit("RAPID_MOVEMENT").alias("alert_type"),
        F.lit("CRITICAL").alias("severity"),
        F.col("transaction_id").alias("trigger_txn_id"),
        F.col("owner_id").alias("customer_id"),
        "account_no", "inflow_2h", "outflow_2h", "ratio",
        F.timestamp_micros("ts_us").alias("alert_ts"),
    )


def dormant_alerts(touches: DataFrame, bucket_days: int = 7, carried: DataFrame | None = None,
                   least: Decimal = DORMANT_MIN_AMOUNT) -> DataFrame:
    """Scored transfers of 1 lakh+ from accounts whose previous completed activity is 90+ days old.

    ``carried`` (account_no, carried_ts_us) optionally supplies, per account,
    the latest completed activity before the rows given, for callers that
    judge the feed slice by slice.
    """
    judged = F.coalesce(F.col("sent") & F.col("scored") & (F.col("amount") >= _lit_money(least)), F.lit(False))
    completed = F.col("completed")
    # Most rows only say when their account was active; details go along for the others.
    activity = touches.select("account_no", "ts_us", (F.col("effective_status") == "COMPLETED").alias("completed"), judged.alias("judged"),
                              *[F.when(judged, F.col(c)).alias(c) for c in ("transaction_id", "customer_id", "amount")])
    with_prior = latest_prior(activity, ["account_no"], "ts_us", completed,
                              bucket_us=bucket_days * MICROS_PER_DAY).filter("judged")
    if carried is not None:
        with_prior = with_prior.join(carried, "account_no", "left").withColumn(
            "prior_ts_us", F.greatest("prior_ts_us", "carried_ts_us")).drop("carried_ts_us")
    others_now = F.col("peer_flagged") - F.when(completed, 1).otherwise(0)
    last_us = F.when(others_now > 0, F.col("ts_us")).otherwise(F.col("prior_ts_us"))
    return _dormant_alerts(with_prior.withColumn("prior_ts_us", last_us))


def _dormant_alerts(with_prior: DataFrame) -> DataFrame:
    judged = (
        with_prior.withColumn("last_activity", F.timestamp_micros("prior_ts_us"))
        .filter(F.col("last_activity").isNotNull())
        .withColumn("days_dormant",
                    F.datediff(F.to_date(F.timestamp_micros("ts_us")), F.to_date("last_activity")).cast("int"))
        .filter(F.col("days_dormant") >= DORMANT_MIN_DAYS)
    )
    return judged.select(
        F.lit("DORMANT_ACTIVATED").alias("alert_type"),
        F.lit("HIGH").alias("severity"),
        F.col("transaction_id").alias("trigger_txn_id"),
        F.col("transaction_id"),
        "customer_id", "account_no", "amount", "last_activity", "days_dormant",
        F.timestamp_micros("ts_us").alias("alert_ts"),
    )


# --------------------------------------------------------------------------------------
# The window rules together


def window_findings(touches: DataFrame, bucket_hours: int = 168, min_total: Decimal = STRUCTURING_MIN_TOTAL,
                    max_singles: tuple[Decimal, ...] = (STRUCTURING_MAX_SINGLE,), min_inflow: Decimal = RAPID_MIN_INFLOW,
                    least: Decimal = DORMANT_MIN_AMOUNT) -> DataFrame:
    """The touches that the structuring, rapid-movement and dormancy rules need, from one shuffle and one sort.

    Kept are the touches for which a rule raises an alert (``split``, ``rapid``) or has to know about earlier
    buckets of time (``waits``, for dormancy), and one row (``opens``) for each account and bucket with its latest
    completed activity.  ``big0``, ``big1``... say how many of the day's transfers reach each of ``max_singles``.
    """
    bigs = [f"big{k}" for k in range(len(max_singles))]
    amount, ts, listed = F.col("amount"), F.col("ts_us"), F.col("pan_listed")
    day, hours = STRUCTURING_WINDOW_HOURS * MICROS_PER_HOUR, RAPID_WINDOW_HOURS * MICROS_PER_HOUR
    narrow = touches.select(
        "transaction_id", "account_no", F.when(F.col("sent"), F.col("customer_id")).alias("customer_id"), "amount", "ts_us", "sent", "received",
        "scored", "pan_listed", is_live("provisional_status").alias("live"), (F.col("provisional_status") == "COMPLETED").alias("completed"))
    dealt = deal_by_time(narrow, ["account_no"], "ts_us", day, bucket_hours * MICROS_PER_HOUR)
    at_home = ts >= F.col("_wb") * F.lit(bucket_hours * MICROS_PER_HOUR)

    # The watch-list blocks a transfer only after it was judged, so it counts for its own row and for no other.
    sends, takes = F.col("sent") & F.col("live"), F.col("received") & F.col("completed")
    active = F.col("completed") & ~listed
    reaches = [amount >= _lit_money(m) for m in max_singles]
    counted = {"n": (sends, F.lit(1)), "out": (sends, amount), "in": (takes, amount),
               **{b: (sends & r, F.lit(1)) for b, r in zip(bigs, reaches)}}
    bucket = Window.partitionBy("account_no", "_wb")
    order = bucket.orderBy("ts_us")
    upto = lambda name, back: F.coalesce(F.sum(F.when(counted[name][0] & ~listed, counted[name][1])).over(
        order.rangeBetween(Window.unboundedPreceding, back)), F.lit(0)).alias(f"{name}_{-back}")
    framed = dealt.select(
        "*", *[upto(name, 0) for name in counted], *[upto(name, -day - 1) for name in ("n", "out", *bigs)],
        *[upto(name, -hours - 1) for name in ("n", "out", "in")],
        F.max(F.when(active, ts)).over(order.rangeBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.count_if(active).over(order.rangeBetween(0, 0)).alias("now"))
    within = lambda name, frame: F.col(f"{name}_0") - F.col(f"{name}_{frame + 1}") + F.when(counted[name][0] & listed, counted[name][1]).otherwise(0)
    judged = F.col("sent") & F.col("scored")
    summed = framed.select(
        *narrow.columns, "_wb", within("n", day).cast("bigint").alias("txn_count"), within("out", day).cast("decimal(25,2)").alias("total_24h"),
        *[within(b, day).cast("int").alias(b) for b in bigs], within("in", hours).cast("decimal(25,2)").alias("inflow_2h"),
        F.when(within("n", hours) > 0, within("out", hours)).cast("decimal(25,2)").alias("outflow_2h"),
        # Activity in the same bucket is too recent for dormancy.
        (judged & (amount >= _lit_money(least)) & F.col("before").isNull() & (F.col("now") == F.when(active, 1).otherwise(0)) & at_home).alias("waits"))
    ratio = F.when(F.col("inflow_2h") >= F.lit(min_inflow), round_half_up(F.col("outflow_2h") / F.col("inflow_2h"), 2, 38))
    found = summed.select(
        "*", ratio.alias("ratio"), F.max(F.when(active, ts)).over(bucket).alias("latest_us"), F.max("waits").over(bucket).alias("awaited"),
        F.min(F.when(at_home, ts)).over(bucket).alias("first_us")).filter(at_home)
    marked = found.select(
        "transaction_id", "account_no", "customer_id", "amount", "ts_us", "txn_count", "total_24h", *bigs, "inflow_2h", "outflow_2h", "ratio",
        "_wb", "latest_us", "awaited", "waits",
        (judged & (F.col("txn_count") >= STRUCTURING_MIN_COUNT) & (F.col("total_24h") >= F.lit(min_total)) & (F.least(*bigs, F.lit(2**31 - 1)) == 0)).alias("split"),
        F.coalesce(F.col("received") & F.col("scored") & (F.col("ratio") >= F.lit(RAPID_MIN_RATIO)), F.lit(False)).alias("rapid"),
        ((ts == F.col("first_us")) & (F.col("latest_us").isNotNull() | F.col("awaited"))).alias("opens"))
    raised = F.col("split") | F.col("rapid") | F.col("waits")
    own = {"account_no", "_wb", "latest_us", "awaited", "waits", "split", "rapid", "opens"}
    return marked.filter(raised | F.col("opens")).select(
        *[F.col(c) if c in own else F.when(raised, F.col(c)).alias(c) for c in marked.columns])


class WindowFindings:
    """Alerts of the three window rules for runs that need all of them.  The findings are checkpointed."""

    def __init__(self, touches: DataFrame, accounts: DataFrame, **limits):
        checkpoint_dir(touches.sparkSession)
        self.accounts = accounts
        self.rows = window_findings(touches, **limits).checkpoint(eager=True)
        self.bigs = [c for c in self.rows.columns if c.startswith("big")]

    def structuring(self) -> DataFrame:
        return self.rows.filter("split").select(
            F.lit("STRUCTURING").alias("alert_type"), F.lit("CRITICAL").alias("severity"), F.col("transaction_id").alias("trigger_txn_id"),
            F.lit(None).cast("bigint").alias("transaction_id"), "customer_id", "account_no", "txn_count", "total_24h", *self.bigs,
            F.timestamp_micros("ts_us").alias("alert_ts"))

    def rapid(self) -> DataFrame:
        return _rapid_alerts(self.rows.filter("rapid"), self.accounts)

    def latest_completed(self) -> DataFrame:
        """Latest completed activity of each account (``account_no``, ``completed_us``)."""
        return self.rows.filter("opens and latest_us is not null").groupBy("account_no").agg(F.max("latest_us").alias("completed_us"))

    def dormant(self, carried: DataFrame | None = None) -> DataFrame:
        """``carried`` is as in ``dormant_alerts``."""
        earlier = Window.partitionBy("account_no").orderBy("_wb").rangeBetween(Window.unboundedPreceding, -1)
        prior = self.rows.filter("opens").select("account_no", "_wb", "awaited", F.max("latest_us").over(earlier).alias("prior_ts_us")).filter(
            "awaited").groupBy("account_no", "_wb").agg(F.max("prior_ts_us").alias("prior_ts_us"))
        waiting = self.rows.filter("waits").join(prior, ["account_no", "_wb"], "left")
        if carried is not None:
            waiting = waiting.join(carried, "account_no", "left").withColumn("prior_ts_us", F.greatest("prior_ts_us", "carried_ts_us"))
        return _dormant_alerts(waiting)


# --------------------------------------------------------------------------------------
# Consequences of the rules


def effective_statuses(screened: DataFrame) -> DataFrame:
    """Final status of every transaction after the two blocking rules."""
    return screened.select(
        "transaction_id",
        F.col("transaction_status").alias("stored_status"),
        "effective_status",
        (F.col("large") | F.col("pan_listed")).cast("int").alias("blocked_by_rule"),
    )


def account_suspensions(screened: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every account, suspended when it sent a scored transaction of 50 lakh or more."""
    hit = (screened.filter(F.col("large")).select(F.col("from_account_no").alias("account_no"))
           .dropDuplicates(["account_no"]).withColumn("_hit", F.lit(1)))
    return accounts.select("account_no", "status").join(hit, "account_no", "left").select(
        "account_no",
        F.when(F.col("_hit") == 1, F.lit("SUSPENDED")).otherwise(F.col("status")).alias("status"),
        F.coalesce(F.col("_hit"), F.lit(0)).cast("int").alias("suspended"),
    )


def customer_risk_updates(structuring: DataFrame, customers: DataFrame) -> DataFrame:
    """Risk score raised by 30 per structuring alert, capped at 100, and the customer flagged."""
    n = structuring.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = customers.select("customer_id", "risk_score", "is_flagged").join(n, "customer_id", "left")
    hits = F.coalesce(F.col("_n"), F.lit(0))
    raised = F.least(F.col("risk_score") + F.lit(RISK_STEP) * hits, F.lit(RISK_CAP))
    return joined.select(
        "customer_id",
        F.when(hits > 0, raised).otherwise(F.col("risk_score")).cast("decimal(5,2)").alias("risk_score"),
        F.when(hits > 0, F.lit(1)).otherwise(F.col("is_flagged")).cast("int").alias("is_flagged"),
        hits.cast("bigint").alias("structuring_alerts"),
    )


# Sentence templates of the alert descriptions, one per rule ({} are filled in order).
DESCRIPTION_TEMPLATES = {
    ("LARGE_TRANSACTION", "CRITICAL"): "₹{} from account {}: stopped, since single transfers of ₹50,00,000 or more need clearance.",
    ("LARGE_TRANSACTION", "HIGH"): "Account {} sent ₹{} at once; ₹10,00,000 or more must be reported.",
    ("STRUCTURING", "CRITICAL"): "Account {}: {} transfers within a day add up to ₹{}, though none reaches ₹10,00,000.",
    ("VELOCITY_SPIKE", "HIGH"): "Customer {} sent ₹{}, {} standard deviations over a mean of ₹{}.",
    ("RAPID_MOVEMENT", "CRITICAL"): "Account {} took in ₹{} in two hours and passed on {}% of it.",
    ("DORMANT_ACTIVATED", "HIGH"): "Account {}: first activity after {} days, a transfer of ₹{}.",
    ("BLACKLIST_MATCH", "CRITICAL"): "PAN {} is on the watch-list; the transfer was stopped.",
}


def _fill(template: str, *values: Column) -> Column:
    parts = template.split("{}")
    out = [F.lit(parts[0])]
    for value, text in zip(values, parts[1:]):
        out += [value.cast("string"), F.lit(text)]
    return F.concat(*out)


def describe(alerts: DataFrame) -> DataFrame:
    """Add the human-readable ``description`` of each rule's alerts (amounts as whole rupees with separators)."""
    t = DESCRIPTION_TEMPLATES
    kind = F.col("alert_type")
    cols = set(alerts.columns)

    def c(name: str) -> Column:
        return F.col(name) if name in cols else F.lit(None)

    text = (
        F.when((kind == "LARGE_TRANSACTION") & (F.col("severity") == "CRITICAL"),
               _fill(t[("LARGE_TRANSACTION", "CRITICAL")], thousands(c("amount")), c("account_no")))
        .when(kind == "LARGE_TRANSACTION",
              _fill(t[("LARGE_TRANSACTION", "HIGH")], c("account_no"), thousands(c("amount"))))
        .when(kind == "STRUCTURING",
              _fill(t[("STRUCTURING", "CRITICAL")], c("account_no"), c("txn_count"), thousands(c("total_24h"))))
        .when(kind == "VELOCITY_SPIKE",
              _fill(t[("VELOCITY_SPIKE", "HIGH")], c("customer_id"), thousands(c("amount")),
                    F.round(c("z_score"), 1).cast("decimal(10,1)"), thousands(c("profile_avg"))))
        .when(kind == "RAPID_MOVEMENT",
              _fill(t[("RAPID_MOVEMENT", "CRITICAL")], c("account_no"), thousands(c("inflow_2h")),
                    F.round(c("ratio") * 100, 0).cast("decimal(10,0)")))
        .when(kind == "DORMANT_ACTIVATED",
              _fill(t[("DORMANT_ACTIVATED", "HIGH")], c("account_no"), c("days_dormant"), thousands(c("amount"))))
        .when(kind == "BLACKLIST_MATCH", _fill(t[("BLACKLIST_MATCH", "CRITICAL")], c("pan_number")))
    )
    return alerts.withColumn("description", text)


def alert_id(alert_type: Column, trigger_txn_id: Column) -> Column:
    """Deterministic alert id, the same on every run for the same rule and trigger."""
    return F.sha2(F.concat_ws(":", alert_type, trigger_txn_id.cast("string")), 256)


def _to_alert(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    cols = {c: F.col(c) for c in df.columns}
    out = [F.col(e) for e in extra]
    types = {"transaction_id": "bigint", "customer_id": "string", "account_no": "bigint",
             "amount": "decimal(15,2)"}
    for name in ALERT_COLUMNS[1:]:
        if name in cols:
            out.append(cols[name].alias(name))
        else:
            out.append(F.lit(None).cast(types[name]).alias(name))
    return df.select(*out).withColumn("alert_id", alert_id(F.col("alert_type"), F.col("trigger_txn_id"))) \
        .select(*ALERT_COLUMNS, *extra)


class AmlRun:
    """All rules over one set of tables, sharing the screened feed and account touches."""

    def __init__(self, txns: DataFrame, accounts: DataFrame, customers: DataFrame,
                 watchlist: DataFrame, profiles: DataFrame | None = None):
        self.accounts = accounts
        self.customers = customers
        self.profiles = profiles
        self.screened = screen_transactions(txns, accounts, customers, watchlist)
        self.touches = account_touches(self.screened)

    def stored(self) -> AmlRun:
        """Checkpoint the screened feed, so that several rules can read it without screening it again."""
        checkpoint_dir(self.screened.sparkSession)
        self.screened = self.screened.checkpoint(eager=True)
        self.touches = account_touches(self.screened)
        return self

    @cached_property
    def findings(self) -> WindowFindings:
        """The three window rules together, for runs that need all of them."""
        return WindowFindings(self.touches, self.accounts)

    def _all_rules(self) -> list[DataFrame]:
        found = self.findings
        return [self.large(), found.structuring(), self.velocity(), found.rapid(), found.dormant(), self.blacklist()]

    def large(self) -> DataFrame:
        return large_transaction_alerts(self.screened)

    def structuring(self) -> DataFrame:
        return structuring_alerts(self.screened)

    def velocity(self) -> DataFrame:
        return velocity_alerts(self.screened, self.profiles)

    def rapid(self) -> DataFrame:
        return rapid_movement_alerts(self.touches, self.accounts)

    def rapid_any_leg(self) -> DataFrame:
        return rapid_movement_any_leg_alerts(self.touches, self.accounts, self.customers)

    def dormant(self) -> DataFrame:
        return dormant_alerts(self.touches)

    def blacklist(self) -> DataFrame:
        return blacklist_alerts(self.screened)

    def alerts(self) -> DataFrame:
        """Union of the six rules in the common alert layout."""
        parts = self._all_rules()
        out = _to_alert(parts[0])
        for part in parts[1:]:
            out = out.unionByName(_to_alert(part))
        return out

    def described_alerts(self) -> DataFrame:
        """The alert union with each alert's description."""
        out = None
        for part in self._all_rules():
            one = _to_alert(describe(part), extra=("description",))
            out = one if out is None else out.unionByName(one)
        return out

    def alerts_of_transfer(self) -> DataFrame:
        """Per transaction, the alerts that carry its id, latest raised first (at most five)."""
        carrying = self.alerts().filter(F.col("transaction_id").isNotNull())
        order = F.array_position(F.array(*[F.lit(r) for r in RULE_ORDER]), F.col("alert_type"))
        w = Window.partitionBy("transaction_id").orderBy(order.desc())
        return carrying.select("transaction_id", "alert_type", "severity",
                               F.row_number().over(w).cast("int").alias("rank")).filter(F.col("rank") <= 5)

    def effective_status(self) -> DataFrame:
        return effective_statuses(self.screened)

    def suspensions(self) -> DataFrame:
        return account_suspensions(self.screened, self.accounts)

    def risk_updates(self) -> DataFrame:
        return customer_risk_updates(self.structuring(), self.customers)


# --------------------------------------------------------------------------------------
# Jobs over a folder of operational tables


def rules_over(spark, base_dir: str) -> AmlRun:
    """The rules over the tables of a folder."""
    from ...sources.tables import Bank
    bank = Bank(spark, base_dir)
    return AmlRun(bank.movements, bank.bank_account, bank.account_holder, bank.watchlist,
                  bank.behavior_profile)


def stored_rules_over(spark, base_dir: str) -> AmlRun:
    """The same for runs that need several rules: the feed is shuffled once, screened and stored."""
    from ...sources.tables import Bank, movements_by_sender
    bank = Bank(spark, base_dir)
    return AmlRun(movements_by_sender(bank.txn_log), bank.bank_account, bank.account_holder, bank.watchlist,
                  bank.behavior_profile).stored()


def run_large_transaction(spark, base_dir: str) -> DataFrame:
    return rules_over(spark, base_dir).large()


def run_structuring(spark, base_dir: str) -> DataFrame:
    return rules_over(spark, base_dir).structuring()


def run_velocity_spike(spark, base_dir: str) -> DataFrame:
    return rules_over(spark, base_dir).velocity()


def run_rapid_movement(spark, base_dir: str) -> DataFrame:
    return rules_over(spark, base_dir).rapid()


def run_rapid_movement_any_leg(spark, base_dir: str) -> DataFrame:
    return rules_over(spark, base_dir).rapid_any_leg()


def run_dormant_account(spark, base_dir: str) -> DataFrame:
    return rules_over(spark, base_dir).dormant()


def run_blacklist_match(spark, base_dir: str) -> DataFrame:
    return rules_over(spark, base_dir).blacklist()


def run_effective_status(spark, base_dir: str) -> DataFrame:
    return rules_over(spark, base_dir).effective_status()


def run_account_suspension(spark, base_dir: str) -> DataFrame:
    return rules_over(spark, base_dir).suspensions()


def run_customer_risk_update(spark, base_dir: str) -> DataFrame:
    return rules_over(spark, base_dir).risk_updates()


def run_alert_descriptions(spark, base_dir: str) -> DataFrame:
    return stored_rules_over(spark, base_dir).described_alerts()


def run_alerts_of_transfer(spark, base_dir: str) -> DataFrame:
    return stored_rules_over(spark, base_dir).alerts_of_transfer()
