"""DuckDB statements, used by the tests as independent checks, for the event-time monitors, over the whole feed at once."""

DISTINCT_TXNS = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id) AS _rn FROM txn_log) WHERE _rn = 1)"

SLIDING_24H_VOLUME_SQL = f"""
WITH t AS (SELECT * FROM {DISTINCT_TXNS}
           WHERE from_account_no IS NOT NULL AND transaction_status IN ('COMPLETED', 'PENDING')),
w AS (SELECT t.from_account_no, date_trunc('hour', t.transaction_timestamp) - to_hours(r.k) AS window_start, t.amount
      FROM t, range(0, 24) AS r(k))
SELECT from_account_no, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS txn_count,
       sum(amount) AS total_amount, max(amount) AS max_amount
FROM w GROUP BY 1, 2
"""

SESSION_ACTIVITY_SQL = f"""
WITH t AS (SELECT * FROM {DISTINCT_TXNS} WHERE from_account_no IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(transaction_timestamp) OVER w IS NULL
                       OR transaction_timestamp - lag(transaction_timestamp) OVER w > INTERVAL 2 HOUR
                     THEN 1 ELSE 0 END AS new
      FROM t WINDOW w AS (PARTITION BY from_account_no ORDER BY transaction_timestamp, transaction_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY from_account_no ORDER BY transaction_timestamp, transaction_id
                               ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT from_account_no, min(transaction_timestamp) AS session_start,
       max(transaction_timestamp) + INTERVAL 2 HOUR AS session_end, count(*) AS txn_count,
       sum(amount) AS total_amount
FROM s GROUP BY from_account_no, sid
"""
