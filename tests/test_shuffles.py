"""How often, and in what form, the jobs send the feed through a shuffle."""

import re

from pyspark.sql import functions as F

from ledgerlens.functions.columns import MICROS_PER_HOUR, event_micros
from ledgerlens.operators.windows import trailing_sums
from ledgerlens.plans.aml import rules
from ledgerlens.plans.casework import run_account_monthly_statement
from ledgerlens.plans.reports import run_customer_360, run_customer_transactions_latest
from ledgerlens.sources.tables import Bank, movements_by_sender


def steps(df):
    """The steps of the plan from the last one to the first, without their arguments."""
    plan = df._jdf.queryExecution().sparkPlan().toString() if df.isStreaming else df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"^[\s:+*\-]*(\(\d+\) )?", "", line) for line in plan.splitlines()]


def shuffles(df):
    return [s for s in steps(df) if s.startswith("Exchange hashpartitioning")]


def test_copies_are_removed_after_a_single_shuffle_without_sorting_before_it(spark, sf0001):
    for df in (Bank(spark, sf0001).transactions, run_customer_transactions_latest(spark, sf0001)):
        found = steps(df)
        last = max(k for k, s in enumerate(found) if s.startswith("Exchange hashpartitioning"))
        assert not [s for s in found[last:] if s.startswith(("Sort", "HashAggregate"))]
    assert len(shuffles(Bank(spark, sf0001).transactions)) == 1


def test_rules_read_the_same_shuffle_of_the_feed(spark, sf0001):
    run = rules.rules_over(spark, sf0001)
    dealt = {re.sub(r"#\d+L?", "", s.split(", REPARTITION")[0]) for df in (run.rapid(), run.dormant(), run.structuring())
             for s in shuffles(df) if "transaction_status" in s}
    assert len(dealt) == 1


def test_window_rules_together_take_one_shuffle_of_the_touches(spark, sf0001):
    run = rules.stored_rules_over(spark, sf0001)
    assert len(shuffles(rules.window_findings(run.touches))) == 1


def test_feed_is_made_distinct_and_joined_with_its_senders_in_one_shuffle(spark, sf0001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bank = Bank(spark, sf0001)
        dealt = shuffles(rules.screen_transactions(movements_by_sender(bank.txn_log), bank.bank_account, bank.account_holder, bank.watchlist))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len([s for s in dealt if "from_account_no" in s]) == 2  # the feed and the copies of its senders


def test_trailing_maxima_need_no_shuffle_of_their_own(spark, sf0001):
    feed = Bank(spark, sf0001).txn_log.withColumn("at", event_micros("transaction_timestamp"))
    both = trailing_sums(feed, ["from_account_no"], "at", 24 * MICROS_PER_HOUR, {"n": F.lit(1)}, maxima={"most": F.col("amount")})
    assert len(shuffles(both)) == 1


def test_one_customers_picture_needs_no_shuffle_of_the_feed(spark, sf0001):
    assert not [s for s in shuffles(run_customer_360(spark, sf0001)) if "account_no" in s or "_acct" in s]


def test_statements_are_summed_from_their_lines(spark, sf0001, tmp_path):
    assert not [s for s in shuffles(run_account_monthly_statement(spark, sf0001, str(tmp_path))) if "transaction_id" in s]
