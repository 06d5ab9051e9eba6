"""Loading the raw transaction feed into a clean, date-partitioned table.

The raw feed is read with its declared schema.  Bad rows go to a quarantine
table with the first failing rule as the reason; good rows are normalised
(transaction type trimmed and upper-cased), redelivered copies are dropped
and the result is written partitioned by transaction date.  Both tables are
written with dynamic partition overwrite through Spark's commit protocol, so
a rerun, or a rerun after an interrupted run, leaves exactly the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import TXN_STATUSES, TXN_TYPES
from ..operators.tables import replace_partitions
from ..session import default_output
from ..sources.tables import read_table

CLEAN_COLUMNS = ["transaction_id", "from_account_no", "to_account_no", "amount", "transaction_type",
                 "transaction_status", "transaction_timestamp", "remarks", "is_aml_reviewed", "txn_date"]


def bad_row_reason() -> Column:
    """First failing validation rule of a raw feed row, null for a good row."""
    norm_type = F.upper(F.trim(F.col("transaction_type")))
    return (
        F.when(F.col("amount").isNull() | (F.col("amount") <= 0), F.lit("NON_POSITIVE_AMOUNT"))
        .when(norm_type.isNull() | ~norm_type.isin(*TXN_TYPES), F.lit("UNKNOWN_TYPE"))
        .when(F.col("transaction_status").isNull() | ~F.col("transaction_status").isin(*TXN_STATUSES),
              F.lit("UNKNOWN_STATUS"))
        .when(F.col("from_account_no").isNull() & F.col("to_account_no").isNull(), F.lit("NO_ACCOUNT"))
    )


def split_feed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of a raw feed."""
    tagged = raw.withColumn("reason", bad_row_reason())
    clean = (tagged.filter(F.col("reason").isNull())
             .withColumn("transaction_type", F.upper(F.trim(F.col("transaction_type"))))
             .dropDuplicates(["transaction_id"])
             .withColumn("txn_date", F.to_date("transaction_timestamp"))
             .select(*CLEAN_COLUMNS))
    quarantine = (tagged.filter(F.col("reason").isNotNull())
                  .withColumn("txn_date", F.to_date("transaction_timestamp")))
    return clean, quarantine


def ingest_feed(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean and quarantine tables under ``out_dir``; returns the clean table as written."""
    clean, quarantine = split_feed(raw)
    replace_partitions(clean, out_dir + "/transactions", ["txn_date"])
    replace_partitions(quarantine, out_dir + "/quarantine", ["txn_date"])
    spark = raw.sparkSession
    return spark.read.parquet(out_dir + "/transactions").select(*CLEAN_COLUMNS)


def run_ingest_transaction_feed(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or default_output(spark, "ingest", base_dir)
    return ingest_feed(read_table(spark, base_dir, "txn_log"), out_dir)
