"""How many alerts the rules would raise at other money thresholds.

Each rule runs once, at thresholds wide enough for every factor, and its alerts keep
the amounts that decided.  Whether an alert would also be raised at a given factor
follows from those amounts, so the windows over the feed are computed once and not
once per factor.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import rules

FACTORS = [Decimal(x) for x in ("0.5", "0.8", "1", "1.25", "2")]
RULES = ["LARGE_TRANSACTION", "STRUCTURING", "RAPID_MOVEMENT", "DORMANT_ACTIVATED"]


def threshold_backtest(run: rules.AmlRun, factors: list[Decimal] = FACTORS) -> DataFrame:
    """Alerts and customers per rule and factor, and the customers gained and lost against factor 1.

    One row per rule and factor, also where nothing is raised.  The amount from which a
    transfer is blocked does not change with the factor.  Alerts without a customer are
    counted as alerts only.
    """
    low, tried = min(factors), [*factors, Decimal(1)]
    found = rules.WindowFindings(
        run.touches, run.accounts, min_total=low * rules.STRUCTURING_MIN_TOTAL, max_singles=tuple(f * rules.STRUCTURING_MAX_SINGLE for f in tried),
        min_inflow=low * rules.RAPID_MIN_INFLOW, least=low * rules.DORMANT_MIN_AMOUNT)

    def raised(alerts: DataFrame, value: str, limit: Decimal, too_big: list[str] | None = None) -> DataFrame:
        """The alerts with one flag per factor, the last one for factor 1.  ``too_big`` counts per factor what rules an alert out."""
        meets = [(F.col(value) >= F.lit(limit * f)) & (F.col(too_big[k]) == 0 if too_big else F.lit(True)) for k, f in enumerate(tried)]
        return alerts.select("alert_type", "customer_id", *[m.cast("int").alias(f"f{k}") for k, m in enumerate(meets)])

    parts = [
        raised(rules.large_transaction_alerts(run.screened, low * rules.LARGE_AMOUNT), "amount", rules.LARGE_AMOUNT),
        raised(found.structuring(), "total_24h", rules.STRUCTURING_MIN_TOTAL, found.bigs),
        raised(found.rapid(), "inflow_2h", rules.RAPID_MIN_INFLOW),
        raised(found.dormant(), "amount", rules.DORMANT_MIN_AMOUNT),
    ]
    names = [f"f{k}" for k in range(len(factors) + 1)]
    every_rule = run.screened.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, RULES))).alias("alert_type"), F.lit(None).cast("string").alias("customer_id"), *[F.lit(0).alias(n) for n in names])
    per_customer = reduce(DataFrame.unionByName, [*parts, every_rule]).groupBy("alert_type", "customer_id").agg(*[F.sum(n).alias(n) for n in names])
    known, usual = F.col("customer_id").isNotNull(), F.col(names[-1]) > 0

    def counts(factor: Decimal, name: str) -> Column:
        hit = F.col(name) > 0
        return F.struct(
            F.lit(factor).cast("decimal(4,2)").alias("factor"), F.sum(name).alias("alert_count"), F.count_if(known & hit).alias("customer_count"),
            F.count_if(known & hit & ~usual).alias("customers_gained"), F.count_if(known & ~hit & usual).alias("customers_lost"))

    per_rule = per_customer.groupBy("alert_type").agg(F.array(*[counts(f, n) for f, n in zip(factors, names)]).alias("rows"))
    return per_rule.select("alert_type", F.inline("rows"))


def run_threshold_backtest(spark, base_dir: str) -> DataFrame:
    """The backtest over the whole feed."""
    return threshold_backtest(rules.stored_rules_over(spark, base_dir))
