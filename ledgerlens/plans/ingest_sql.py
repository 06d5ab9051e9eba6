"""DuckDB statements, used by the tests as independent checks, for the clean transaction feed."""

INGEST_TRANSACTION_FEED_SQL = """
SELECT DISTINCT transaction_id, from_account_no, to_account_no, amount, upper(trim(transaction_type)) AS transaction_type,
       transaction_status, transaction_timestamp, remarks, is_aml_reviewed, CAST(transaction_timestamp AS DATE) AS txn_date
FROM txn_log
WHERE amount > 0
  AND upper(trim(transaction_type)) IN ('TRANSFER','UPI','NEFT','IMPS','RTGS','DEPOSIT','WITHDRAWAL','BILL_PAYMENT')
  AND transaction_status IN ('COMPLETED','PENDING','FAILED','BLOCKED','UNDER_REVIEW')
  AND (from_account_no IS NOT NULL OR to_account_no IS NOT NULL)
"""
