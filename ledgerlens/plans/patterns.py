"""Feed-wide pattern queries: rolling sender statistics, round trips, fund chains,
hot accounts, approximate payee counts and watch-list matches on accounts and names.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MICROS_PER_HOUR, event_micros, is_live, name_key, round_half_up
from ..operators.joins import asof_latest, band_join
from ..operators.keys import dense_key
from ..operators.windows import trailing_sums
from ..session import checkpoint_dir
from ..sources.tables import Bank

ROUND_TRIP_HOURS = 48
ROUND_TRIP_MIN_SHARE = Decimal("0.80")
HOP_HOURS = 2
HOP_MIN_SHARE = Decimal("0.8")
MIN_CHAIN_EDGES = 3
MAX_CHAIN_EDGES = 5
PAYEE_SKETCH_LG_K = 12  # HLL sketch with 4096 buckets: about 1.6% relative standard error


def rolling_24h_account_stats(txns: DataFrame, bucket_hours: int = 96) -> DataFrame:
    """For every sent transaction: count, sum and max of the sender's live transactions in the trailing 24 hours."""
    sent = txns.filter(F.col("from_account_no").isNotNull()).select(
        "transaction_id", "from_account_no", "amount", "transaction_status",
        event_micros("transaction_timestamp").alias("ts_us"))
    live = is_live("transaction_status")
    frame = 24 * MICROS_PER_HOUR
    bucket = bucket_hours * MICROS_PER_HOUR
    sums = trailing_sums(sent, ["from_account_no"], "ts_us", frame,
                         {"txn_count": F.when(live, 1).otherwise(0),
                          "_sum": F.when(live, F.col("amount")).otherwise(0)}, bucket_us=bucket,
                         maxima={"max_24h": F.when(live, F.col("amount"))})
    return sums.select(
        "transaction_id", "from_account_no", F.col("txn_count").cast("bigint"),
        F.col("_sum").cast("decimal(25,2)").alias("total_24h"),
        F.col("max_24h").cast("decimal(15,2)"),
    )


def running_daily_outflow(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """For every sent transaction of a known account: earlier live outflow the same day and limit headroom.

    Partitioned by (sender, day), so one partition never holds more than one
    account-day.
    """
    sent = txns.join(accounts.select(F.col("account_no").alias("from_account_no"), "daily_limit"), "from_account_no")
    sent = sent.withColumn("_day", F.to_date("transaction_timestamp")).repartition("from_account_no", "_day")
    w = (Window.partitionBy("from_account_no", "_day")
         .orderBy("transaction_timestamp", "transaction_id").rowsBetween(Window.unboundedPreceding, -1))
    spent = F.coalesce(F.sum(F.when(is_live("transaction_status"), F.col("amount"))).over(w), F.lit(0))
    return sent.select(
        "transaction_id", "from_account_no",
        spent.cast("decimal(25,2)").alias("spent_before"),
        (F.col("daily_limit") - spent - F.col("amount")).cast("decimal(25,2)").alias("headroom"),
    )


def hot_account_activity(txns: DataFrame) -> DataFrame:
    """Accounts ranked by the number of transactions touching them, with their share of the feed."""
    sides = txns.select(F.explode(F.array(
        F.struct(F.col("from_account_no").alias("account_no"), F.lit(1).alias("s"), F.lit(0).alias("r")),
        F.struct(F.col("to_account_no").alias("account_no"), F.lit(0).alias("s"), F.lit(1).alias("r")),
    )).alias("x")).select("x.*").filter(F.col("account_no").isNotNull())
    per_account = sides.groupBy("account_no").agg(F.sum("s").cast("bigint").alias("sent"),
                                                  F.sum("r").cast("bigint").alias("received"))
    n_txns = txns.select(F.count(F.lit(1))).scalar()
    total = F.col("sent") + F.col("received")
    ranked = per_account.select(
        "account_no", "sent", "received", total.alias("total"),
        round_half_up(total.cast("decimal(20,0)") / n_txns.cast("decimal(20,0)"), 6, 12).alias("share"),
    )
    return dense_key(ranked, [F.col("total").desc(), F.col("account_no").asc()], "position")


def approx_distinct_payees_monthly(txns: DataFrame, lg_k: int = PAYEE_SKETCH_LG_K) -> DataFrame:
    """Approximate distinct payees per sender and month from mergeable HLL sketches.

    The sketch keeps exact coupons while a group is small, so small counts
    are exact; larger counts carry about 1.6% standard error at lg_k = 12.
    Monthly sketches can be unioned into quarters or years without rescanning.
    """
    rows = txns.filter((F.col("transaction_status") == "COMPLETED") & F.col("from_account_no").isNotNull()
                       & F.col("to_account_no").isNotNull())
    return rows.groupBy("from_account_no", F.date_format("transaction_timestamp", "yyyy-MM").alias("year_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("to_account_no", lg_k)).cast("bigint").alias("approx_payees"),
        F.count(F.lit(1)).cast("bigint").alias("txn_count"),
    )


def round_trips(txns: DataFrame) -> DataFrame:
    """Pairs (out, back): money A -> B and 80-100% of it back B -> A within 48 hours after."""
    edges = txns.filter((F.col("transaction_status") == "COMPLETED") & F.col("from_account_no").isNotNull()
                        & F.col("to_account_no").isNotNull()
                        & (F.col("from_account_no") != F.col("to_account_no"))).select(
        "transaction_id", "from_account_no", "to_account_no", "amount",
        event_micros("transaction_timestamp").alias("ts_us"))
    pairs = band_join(edges, edges, [("to_account_no", "from_account_no"), ("from_account_no", "to_account_no")],
                      "ts_us", "ts_us", 0, ROUND_TRIP_HOURS * MICROS_PER_HOUR, lower_inclusive=False)
    out_amt, back_amt = F.col("l.amount"), F.col("r.amount")
    return pairs.filter((back_amt >= out_amt * F.lit(ROUND_TRIP_MIN_SHARE)) & (back_amt <= out_amt)).select(
        F.col("l.transaction_id").alias("out_txn_id"), F.col("r.transaction_id").alias("back_txn_id"),
        F.col("l.from_account_no").alias("account_a"), F.col("l.to_account_no").alias("account_b"),
        out_amt.alias("out_amount"), back_amt.alias("back_amount"),
        round_half_up(back_amt / out_amt, 4, 10).alias("returned_ratio"),
    )


def customer_profile_asof(txns: DataFrame, accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """For each transaction of a known sender account, the owner's latest stored profile on its date."""
    sent = txns.join(accounts.select(F.col("account_no").alias("from_account_no"), "customer_id"), "from_account_no") \
        .withColumn("txn_date", F.to_date("transaction_timestamp"))
    prof = profiles.select(F.col("customer_id").alias("p_customer_id"), "profile_id", "window_end",
                           "avg_txn_amount", "stddev_txn_amount")
    joined = asof_latest(sent, prof, "customer_id", "p_customer_id", "txn_date", "window_end", how="left")
    return joined.select("transaction_id", "customer_id", "profile_id", "window_end", "avg_txn_amount",
                         "stddev_txn_amount")


def watchlist_account_name_matches(txns: DataFrame, accounts: DataFrame, customers: DataFrame,
                                   watchlist: DataFrame) -> DataFrame:
    """Scored transactions whose sender account number or owner name is on the watch-list.

    Matching is decided once per account (a dimension-sized join), then the
    flags are joined to the feed.
    """
    owners = accounts.select("account_no", "customer_id").join(customers.select("customer_id", "full_name"),
                                                               "customer_id")
    acct_keys = (watchlist.filter(F.col("entity_type") == "ACCOUNT")
                 .select(F.trim("entity_value").alias("_acct_key")).dropDuplicates())
    name_keys = (watchlist.filter(F.col("entity_type") == "NAME")
                 .select(name_key("entity_value").alias("_name_key")).dropDuplicates())
    by_acct = (owners.withColumn("_acct_key", F.col("account_no").cast("string"))
               .join(acct_keys, "_acct_key", "left_semi").withColumn("entity_type", F.lit("ACCOUNT")))
    by_name = (owners.withColumn("_name_key", name_key("full_name"))
               .join(name_keys, "_name_key", "left_semi").withColumn("entity_type", F.lit("NAME")))
    hits = by_acct.select("account_no", "customer_id", "entity_type").unionByName(
        by_name.select("account_no", "customer_id", "entity_type"))
    return txns.join(hits.withColumnRenamed("account_no", "from_account_no"), "from_account_no").select(
        F.col("transaction_id").alias("trigger_txn_id"), "entity_type", "customer_id",
        F.col("from_account_no").alias("account_no"))


def fund_chains(txns: DataFrame, min_edges: int = MIN_CHAIN_EDGES, max_edges: int = MAX_CHAIN_EDGES) -> DataFrame:
    """Maximal chains of 3-5 transfers where money arriving at an account leaves again within two hours.

    A hop e -> f needs f to leave e's receiver strictly after e, at most two
    hours later, with at least 80% of e's amount.  Hop pairs come from a
    time-bucketed band join; chains grow one hop per step (each step is
    checkpointed to cut lineage) and never revisit an account.  A chain is
    kept when no chain one edge longer has it as prefix or suffix; a chain
    of the maximum length is always kept.
    """
    edges = txns.filter((F.col("transaction_status") == "COMPLETED") & F.col("from_account_no").isNotNull()
                        & F.col("to_account_no").isNotNull()
                        & (F.col("from_account_no") != F.col("to_account_no"))).select(
        F.col("transaction_id").alias("id"), F.col("from_account_no").alias("src"),
        F.col("to_account_no").alias("dst"), "amount", event_micros("transaction_timestamp").alias("ts_us"))
    hops = band_join(edges, edges, [("dst", "src")], "ts_us", "ts_us", 0, HOP_HOURS * MICROS_PER_HOUR,
                     lower_inclusive=False).filter(F.col("r.amount") >= F.col("l.amount") * F.lit(HOP_MIN_SHARE)) \
        .select(F.col("l.id").alias("e"), F.col("r.id").alias("f"), F.col("l.src").alias("e_src"),
                F.col("l.dst").alias("mid"), F.col("r.dst").alias("f_dst"))
    checkpoint_dir(txns.sparkSession)
    hops = hops.checkpoint(eager=True)
    chains = {2: hops.filter(F.col("e_src") != F.col("f_dst")).select(
        F.array("e", "f").alias("edges"), F.array("e_src", "mid", "f_dst").alias("accts"), F.col("f").alias("last"))}
    for k in range(3, max_edges + 1):
        grown = chains[k - 1].join(hops, F.col("last") == F.col("e")).filter(
            ~F.array_contains(F.col("accts"), F.col("f_dst"))).select(
            F.concat("edges", F.array("f")).alias("edges"), F.concat("accts", F.array("f_dst")).alias("accts"),
            F.col("f").alias("last"))
        chains[k] = grown.checkpoint(eager=True)
    kept = []
    for k in range(min_edges, max_edges + 1):
        c = chains[k]
        if k < max_edges:
            longer = chains[k + 1]
            prefixes = longer.select(F.slice("edges", 1, k).alias("edges")).dropDuplicates()
            suffixes = longer.select(F.slice("edges", 2, k).alias("edges")).dropDuplicates()
            c = c.join(prefixes, "edges", "left_anti").join(suffixes, "edges", "left_anti")
        kept.append(c.select(
            F.col("edges")[0].alias("start_txn_id"), F.col("edges").alias("chain"), F.lit(k).alias("hops"),
            F.col("accts")[0].alias("first_account"), F.col("accts")[k].alias("last_account")))
    out = kept[0]
    for part in kept[1:]:
        out = out.unionByName(part)
    return out


# --------------------------------------------------------------------------------------
# Jobs


def run_rolling_24h_account_stats(spark, base_dir: str) -> DataFrame:
    return rolling_24h_account_stats(Bank(spark, base_dir).transactions)


def run_running_daily_outflow(spark, base_dir: str) -> DataFrame:
    b = Bank(spark, base_dir)
    return running_daily_outflow(b.transactions, b.bank_account)


def run_hot_account_activity(spark, base_dir: str) -> DataFrame:
    return hot_account_activity(Bank(spark, base_dir).transactions)


def run_approx_distinct_payees_monthly(spark, base_dir: str) -> DataFrame:
    return approx_distinct_payees_monthly(Bank(spark, base_dir).transactions)


def run_round_trip_detection(spark, base_dir: str) -> DataFrame:
    return round_trips(Bank(spark, base_dir).transactions)


def run_customer_profile_asof(spark, base_dir: str) -> DataFrame:
    b = Bank(spark, base_dir)
    return customer_profile_asof(b.transactions, b.bank_account, b.behavior_profile)


def run_watchlist_account_name_match(spark, base_dir: str) -> DataFrame:
    b = Bank(spark, base_dir)
    return watchlist_account_name_matches(b.transactions, b.bank_account, b.account_holder, b.watchlist)


def run_multi_hop_fund_trace(spark, base_dir: str) -> DataFrame:
    return fund_chains(Bank(spark, base_dir).transactions)
