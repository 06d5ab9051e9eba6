"""DuckDB statements, used by the tests as independent checks, for the daily summaries and behaviour profiles."""

DISTINCT_TXNS = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id) AS _rn FROM txn_log) WHERE _rn = 1)"

_SUMMARY = f"""
SELECT coalesce(from_account_no, to_account_no) AS account_no, CAST(transaction_timestamp AS DATE) AS summary_date,
       sum(CASE WHEN from_account_no IS NOT NULL THEN amount ELSE 0 END) AS total_debit,
       sum(CASE WHEN to_account_no IS NOT NULL THEN amount ELSE 0 END) AS total_credit,
       count(*) AS txn_count, max(amount) AS max_single_txn, count(DISTINCT to_account_no) AS distinct_payees
FROM {DISTINCT_TXNS} WHERE transaction_status = 'COMPLETED' {{where}}
GROUP BY 1, 2
"""

# Day before the default as_of of 2025-03-01.
NIGHTLY_DAILY_SUMMARY_SQL = _SUMMARY.format(where="AND CAST(transaction_timestamp AS DATE) = DATE '2025-02-28'")

DAILY_SUMMARY_BACKFILL_SQL = _SUMMARY.format(where="")

DAILY_SUMMARY_TWO_LEG_SQL = f"""
WITH d AS (SELECT * FROM {DISTINCT_TXNS}
           WHERE transaction_status = 'COMPLETED' AND CAST(transaction_timestamp AS DATE) = DATE '2025-02-28'),
legs AS (SELECT from_account_no AS account_no, true AS debit, * FROM d WHERE from_account_no IS NOT NULL
         UNION ALL SELECT to_account_no, false, * FROM d WHERE to_account_no IS NOT NULL)
SELECT account_no, DATE '2025-02-28' AS summary_date,
       sum(CASE WHEN debit THEN amount ELSE 0 END) AS total_debit,
       sum(CASE WHEN NOT debit THEN amount ELSE 0 END) AS total_credit,
       count(DISTINCT transaction_id) AS txn_count, max(amount) AS max_single_txn,
       count(DISTINCT CASE WHEN debit THEN to_account_no END) AS distinct_payees
FROM legs GROUP BY account_no
"""

# Profile as of 2025-03-01: window from 2024-12-31.
NIGHTLY_BEHAVIOR_PROFILE_SQL = f"""
WITH sent AS (
  SELECT a.customer_id, t.amount, t.to_account_no FROM {DISTINCT_TXNS} t
  JOIN bank_account a ON a.account_no = t.from_account_no
  WHERE t.transaction_status = 'COMPLETED' AND t.transaction_timestamp >= TIMESTAMP '2024-12-31 00:00:00')
SELECT c.customer_id, DATE '2024-12-31' AS window_start, DATE '2025-03-01' AS window_end,
       coalesce(round(CAST(sum(s.amount) / count(s.amount) AS DECIMAL(38, 10)), 2), 0) AS avg_txn_amount,
       round(CAST(count(s.amount) / 60 AS DECIMAL(38, 10)), 2) AS avg_daily_txn_count,
       coalesce(round(sum(s.amount) * 0.5, 2), 0) AS avg_monthly_outflow,
       coalesce(round(CAST(stddev_pop(s.amount) AS DECIMAL(38, 10)), 2), 0) AS stddev_txn_amount,
       count(DISTINCT s.to_account_no) AS total_unique_payees
FROM account_holder c LEFT JOIN sent s ON s.customer_id = c.customer_id
GROUP BY c.customer_id
"""
