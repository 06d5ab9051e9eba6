"""DuckDB statements, used by the tests as independent checks, for the feed-pattern queries, as plain joins."""

DISTINCT_TXNS = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id) AS _rn FROM txn_log) WHERE _rn = 1)"

ROLLING_24H_ACCOUNT_STATS_SQL = f"""
WITH t AS {DISTINCT_TXNS}
SELECT r.transaction_id, r.from_account_no,
       count(o.transaction_id) AS txn_count, coalesce(sum(o.amount), 0) AS total_24h, max(o.amount) AS max_24h
FROM t r LEFT JOIN t o
  ON o.from_account_no = r.from_account_no
 AND o.transaction_timestamp BETWEEN r.transaction_timestamp - INTERVAL 24 HOUR AND r.transaction_timestamp
 AND o.transaction_status IN ('COMPLETED', 'PENDING')
WHERE r.from_account_no IS NOT NULL
GROUP BY r.transaction_id, r.from_account_no
"""

RUNNING_DAILY_OUTFLOW_SQL = f"""
WITH t AS {DISTINCT_TXNS}
SELECT r.transaction_id, r.from_account_no, coalesce(sum(o.amount), 0) AS spent_before,
       a.daily_limit - coalesce(sum(o.amount), 0) - r.amount AS headroom
FROM t r JOIN bank_account a ON a.account_no = r.from_account_no
LEFT JOIN t o
  ON o.from_account_no = r.from_account_no
 AND CAST(o.transaction_timestamp AS DATE) = CAST(r.transaction_timestamp AS DATE)
 AND (o.transaction_timestamp < r.transaction_timestamp
      OR (o.transaction_timestamp = r.transaction_timestamp AND o.transaction_id < r.transaction_id))
 AND o.transaction_status IN ('COMPLETED', 'PENDING')
GROUP BY r.transaction_id, r.from_account_no, a.daily_limit, r.amount
"""

HOT_ACCOUNT_ACTIVITY_SQL = f"""
WITH t AS {DISTINCT_TXNS},
sides AS (SELECT from_account_no AS account_no, 1 AS s, 0 AS r FROM t WHERE from_account_no IS NOT NULL
          UNION ALL SELECT to_account_no, 0, 1 FROM t WHERE to_account_no IS NOT NULL),
agg AS (SELECT account_no, sum(s) AS sent, sum(r) AS received, sum(s) + sum(r) AS total FROM sides GROUP BY account_no)
SELECT account_no, sent, received, total,
       round(CAST(total AS DECIMAL(38, 12)) / (SELECT count(*) FROM t), 6) AS share,
       CAST(row_number() OVER (ORDER BY total DESC, account_no) AS INTEGER) AS position
FROM agg
"""

ROUND_TRIP_DETECTION_SQL = f"""
WITH e AS (SELECT * FROM {DISTINCT_TXNS}
           WHERE transaction_status = 'COMPLETED' AND from_account_no IS NOT NULL AND to_account_no IS NOT NULL
             AND from_account_no <> to_account_no)
SELECT o.transaction_id AS out_txn_id, b.transaction_id AS back_txn_id, o.from_account_no AS account_a,
       o.to_account_no AS account_b, o.amount AS out_amount, b.amount AS back_amount,
       round(CAST(b.amount AS DECIMAL(38, 12)) / o.amount, 4) AS returned_ratio
FROM e o JOIN e b
  ON b.from_account_no = o.to_account_no AND b.to_account_no = o.from_account_no
 AND b.transaction_timestamp > o.transaction_timestamp
 AND b.transaction_timestamp <= o.transaction_timestamp + INTERVAL 48 HOUR
WHERE b.amount >= 0.80 * o.amount AND b.amount <= o.amount
"""

CUSTOMER_PROFILE_ASOF_SQL = f"""
WITH t AS (SELECT t.*, a.customer_id FROM {DISTINCT_TXNS} t JOIN bank_account a ON a.account_no = t.from_account_no),
pick AS (SELECT t.transaction_id, arg_max(p.profile_id, p.window_end) AS profile_id
         FROM t JOIN behavior_profile p ON p.customer_id = t.customer_id
          AND p.window_end <= CAST(t.transaction_timestamp AS DATE)
         GROUP BY t.transaction_id)
SELECT t.transaction_id, t.customer_id, p.profile_id, p.window_end, p.avg_txn_amount, p.stddev_txn_amount
FROM t LEFT JOIN pick USING (transaction_id) LEFT JOIN behavior_profile p ON p.profile_id = pick.profile_id
"""

WATCHLIST_ACCOUNT_NAME_MATCH_SQL = f"""
WITH s AS (SELECT t.transaction_id, t.from_account_no, c.customer_id, c.full_name FROM {DISTINCT_TXNS} t
           JOIN bank_account a ON a.account_no = t.from_account_no JOIN account_holder c ON c.customer_id = a.customer_id)
SELECT DISTINCT s.transaction_id AS trigger_txn_id, 'ACCOUNT' AS entity_type, s.customer_id, s.from_account_no AS account_no
FROM s JOIN watchlist w ON w.entity_type = 'ACCOUNT' AND trim(w.entity_value) = CAST(s.from_account_no AS VARCHAR)
UNION ALL
SELECT DISTINCT s.transaction_id, 'NAME', s.customer_id, s.from_account_no
FROM s JOIN watchlist w ON w.entity_type = 'NAME'
 AND lower(regexp_replace(trim(w.entity_value), '\\s+', ' ', 'g')) = lower(regexp_replace(trim(s.full_name), '\\s+', ' ', 'g'))
"""

APPROX_PAYEES_EXACT_SQL = f"""
SELECT from_account_no, strftime(transaction_timestamp, '%Y-%m') AS year_month,
       count(DISTINCT to_account_no) AS exact_payees, count(*) AS txn_count
FROM {DISTINCT_TXNS}
WHERE transaction_status = 'COMPLETED' AND from_account_no IS NOT NULL AND to_account_no IS NOT NULL
GROUP BY 1, 2
"""

MULTI_HOP_FUND_TRACE_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT transaction_id AS id, from_account_no AS src, to_account_no AS dst, amount,
         transaction_timestamp AS ts
  FROM txn_log
  WHERE transaction_status = 'COMPLETED' AND from_account_no IS NOT NULL AND to_account_no IS NOT NULL
    AND from_account_no <> to_account_no),
h AS (
  SELECT a.id AS e, b.id AS f, b.dst AS f_dst FROM e a JOIN e b
    ON b.src = a.dst AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 2 HOUR AND b.amount >= 0.8 * a.amount),
p AS (
  SELECT [id] AS chain, [src, dst] AS accts, id AS last FROM e
  UNION ALL
  SELECT list_append(p.chain, h.f), list_append(p.accts, h.f_dst), h.f
  FROM p JOIN h ON h.e = p.last
  WHERE len(p.chain) < 5 AND NOT list_contains(p.accts, h.f_dst)),
c AS (SELECT * FROM p WHERE len(chain) >= 3)
SELECT c.chain[1] AS start_txn_id, c.chain, CAST(len(c.chain) AS INTEGER) AS hops, c.accts[1] AS first_account,
       c.accts[len(c.accts)] AS last_account
FROM c
WHERE len(c.chain) = 5 OR NOT EXISTS (
  SELECT 1 FROM p o WHERE len(o.chain) = len(c.chain) + 1
    AND (o.chain[1:len(c.chain)] = c.chain OR o.chain[2:len(o.chain)] = c.chain))
"""
