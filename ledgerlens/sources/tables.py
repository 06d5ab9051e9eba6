"""Reading the operational tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import deal_distinct
from .schemas import SCHEMAS


MOVEMENT_COLUMNS = ["transaction_id", "from_account_no", "to_account_no", "amount", "transaction_status", "transaction_timestamp"]


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (a file or a folder of parts)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one operational table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def distinct_transactions(txn_log: DataFrame) -> DataFrame:
    """The feed with redelivered copies removed (copies share transaction_id and are identical).

    Copies are few, so rows are dealt out before anything is sorted: tasks then sort
    partitions of the shuffle, whose number follows the data, and not whole file splits.
    """
    return txn_log.repartition("transaction_id").dropDuplicates(["transaction_id"])


def distinct_movements(txn_log: DataFrame) -> DataFrame:
    """The distinct transactions of the feed with the columns that say who moved how much, and when.

    All columns are part of the key.  Whatever a rule needs of them, it thus reads the same
    shuffle as the other rules of its query, and the feed is dealt out once for all of them.
    """
    return txn_log.select(*MOVEMENT_COLUMNS).repartition(*MOVEMENT_COLUMNS).distinct()


def movements_by_sender(txn_log: DataFrame) -> DataFrame:
    """The distinct movements, dealt out for a join with the senders' accounts (see ``join_dealt``)."""
    return deal_distinct(txn_log.select(*MOVEMENT_COLUMNS), "from_account_no", "transaction_id")


def distinct_requests(transfer_request: DataFrame) -> DataFrame:
    """Transfer requests with client retries removed (retries share request_id)."""
    return transfer_request.dropDuplicates(["request_id"])


def distinct_triage(alert_triage: DataFrame) -> DataFrame:
    """Triage change feed with redelivered copies removed."""
    return alert_triage.dropDuplicates(["triage_id"])


class Bank:
    """Lazy accessors for the operational tables under one folder.

    Each attribute reads its table once per instance; nothing is cached in
    memory, so Catalyst still prunes columns and pushes filters per query.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        # Feed timestamps are UTC instants; calendar dates must be taken in UTC.
        if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def branch_office(self) -> DataFrame:
        return self.table("branch_office")

    @cached_property
    def staff(self) -> DataFrame:
        return self.table("staff")

    @cached_property
    def account_holder(self) -> DataFrame:
        return self.table("account_holder")

    @cached_property
    def bank_account(self) -> DataFrame:
        return self.table("bank_account")

    @cached_property
    def txn_log(self) -> DataFrame:
        return self.table("txn_log")

    @cached_property
    def transactions(self) -> DataFrame:
        return distinct_transactions(self.txn_log)

    @cached_property
    def movements(self) -> DataFrame:
        return distinct_movements(self.txn_log)

    def transactions_between(self, start, end) -> DataFrame:
        """Distinct transactions with ``start <= transaction_timestamp < end`` (either bound may be None).

        The time filter is applied to the raw feed before copies are removed
        (copies share their timestamp, so the result is the same), which lets
        the filter reach the Parquet scan and skip row groups and partitions.
        """
        from ..functions.columns import utc_instant
        ts = F.col("transaction_timestamp")
        raw = self.txn_log
        if start is not None:
            raw = raw.filter(ts >= utc_instant(start))
        if end is not None:
            raw = raw.filter(ts < utc_instant(end))
        return distinct_transactions(raw)

    @cached_property
    def aml_alert(self) -> DataFrame:
        return self.table("aml_alert")

    @cached_property
    def alert_triage(self) -> DataFrame:
        return self.table("alert_triage")

    @cached_property
    def watchlist(self) -> DataFrame:
        return self.table("watchlist")

    @cached_property
    def behavior_profile(self) -> DataFrame:
        return self.table("behavior_profile")

    @cached_property
    def audit_trail(self) -> DataFrame:
        return self.table("audit_trail")

    @cached_property
    def transfer_request(self) -> DataFrame:
        return self.table("transfer_request")

    @cached_property
    def requests(self) -> DataFrame:
        return distinct_requests(self.transfer_request)

    @cached_property
    def manager_request(self) -> DataFrame:
        return self.table("manager_request")
