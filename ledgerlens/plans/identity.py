"""Customer records that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import linked_groups
from ..sources.tables import Bank


def customer_identity_groups(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Group customers who share a PAN or an email, directly or through other customers.

    Values are compared without outer blanks and letter case; an empty one links nobody.
    One row per customer: ``customer_id``, ``group_id`` (the group's smallest customer_id),
    ``group_size`` and ``group_accounts``, the accounts of all its customers together.
    """
    people = customers.select("customer_id", "pan_number", "email").distinct()
    values = people.select("customer_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("kind"), F.lower(F.trim(c)).alias("text")) for c in ("pan_number", "email")])).alias("value"))
    groups = linked_groups(values.where("value.text <> ''"), "customer_id", "value")
    owned = accounts.groupBy("customer_id").agg(F.count("*").alias("owned"))
    members = (people.select("customer_id").distinct().join(groups, "customer_id", "left").join(owned, "customer_id", "left")
               .select("customer_id", F.coalesce("group_id", "customer_id").alias("group_id"), F.coalesce("owned", F.lit(0)).alias("owned")))
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"), F.sum("owned").alias("group_accounts"))
    return members.join(sizes, "group_id").select("customer_id", "group_id", "group_size", "group_accounts")


def run_customer_identity_groups(spark, base_dir: str) -> DataFrame:
    """Groups among all customers of a folder."""
    b = Bank(spark, base_dir)
    return customer_identity_groups(b.account_holder, b.bank_account)
