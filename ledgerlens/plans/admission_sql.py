"""DuckDB statements, used by the tests as independent checks, for batch transfer admission; the in-order limit fold is a recursive CTE."""

DISTINCT_TXNS = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id) AS _rn FROM txn_log) WHERE _rn = 1)"
DISTINCT_REQUESTS = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS _rn FROM transfer_request) WHERE _rn = 1)"

_VALIDATION = f"""
SELECT request_id,
       CASE WHEN from_account_no IS NULL OR to_account_no IS NULL OR amount IS NULL OR amount <= 0 THEN 'MISSING_FIELDS'
            WHEN from_account_no = to_account_no THEN 'SAME_ACCOUNT' END AS reason
FROM {DISTINCT_REQUESTS}
"""

TRANSFER_REQUEST_VALIDATION_SQL = f"""
SELECT request_id, CAST(reason IS NULL AS INTEGER) AS valid, reason FROM ({_VALIDATION})
"""

_ACCOUNT_CHECKS = f"""
SELECT r.request_id,
       CASE WHEN s.account_no IS NULL OR s.customer_id <> r.customer_id THEN 'NOT_OWNER'
            WHEN s.status <> 'ACTIVE' THEN 'NOT_ACTIVE'
            WHEN s.balance < r.amount THEN 'INSUFFICIENT_BALANCE'
            WHEN d.account_no IS NULL THEN 'DEST_NOT_FOUND'
            WHEN d.status = 'CLOSED' THEN 'DEST_CLOSED' END AS reason
FROM {DISTINCT_REQUESTS} r JOIN ({_VALIDATION}) v ON v.request_id = r.request_id AND v.reason IS NULL
LEFT JOIN bank_account s ON s.account_no = r.from_account_no
LEFT JOIN bank_account d ON d.account_no = r.to_account_no
"""

TRANSFER_ACCOUNT_CHECKS_SQL = _ACCOUNT_CHECKS

_LIMITS = f"""
SELECT r.request_id, coalesce(sum(t.amount), 0) AS spent_today, a.daily_limit,
       CAST(coalesce(sum(t.amount), 0) + r.amount > a.daily_limit AS INTEGER) AS over_limit
FROM {DISTINCT_REQUESTS} r JOIN bank_account a ON a.account_no = r.from_account_no
LEFT JOIN {DISTINCT_TXNS} t
  ON t.from_account_no = r.from_account_no AND t.transaction_status IN ('COMPLETED', 'PENDING')
 AND CAST(t.transaction_timestamp AS DATE) = CAST(r.requested_at AS DATE) AND t.transaction_timestamp <= r.requested_at
WHERE r.amount IS NOT NULL
GROUP BY r.request_id, a.daily_limit, r.amount
"""

DAILY_LIMIT_CHECK_SQL = _LIMITS

_SEQUENTIAL = f"""
WITH RECURSIVE base AS (
  SELECT r.request_id, r.from_account_no AS acct, CAST(r.requested_at AS DATE) AS day, r.amount, l.daily_limit AS lim,
         row_number() OVER (PARTITION BY r.from_account_no, CAST(r.requested_at AS DATE)
                            ORDER BY r.requested_at, r.request_id) AS rn,
         first_value(l.spent_today) OVER (PARTITION BY r.from_account_no, CAST(r.requested_at AS DATE)
                                          ORDER BY r.requested_at, r.request_id) AS start
  FROM {DISTINCT_REQUESTS} r JOIN ({_ACCOUNT_CHECKS}) c ON c.request_id = r.request_id AND c.reason IS NULL
  JOIN ({_LIMITS}) l ON l.request_id = r.request_id),
fold AS (
  SELECT request_id, acct, day, rn, start AS used_before, start + amount <= lim AS ok,
         CASE WHEN start + amount <= lim THEN start + amount ELSE start END AS used_after
  FROM base WHERE rn = 1
  UNION ALL
  SELECT b.request_id, b.acct, b.day, b.rn, f.used_after, f.used_after + b.amount <= b.lim,
         CASE WHEN f.used_after + b.amount <= b.lim THEN f.used_after + b.amount ELSE f.used_after END
  FROM fold f JOIN base b ON b.acct = f.acct AND b.day = f.day AND b.rn = f.rn + 1)
SELECT request_id, CASE WHEN ok THEN 'ACCEPTED' ELSE 'BLOCKED' END AS decision,
       CASE WHEN ok THEN NULL ELSE 'DAILY_LIMIT' END AS reason, used_before
FROM fold
"""

SEQUENTIAL_LIMIT_ADMISSION_SQL = _SEQUENTIAL

_FINAL = f"""
WITH seq AS ({_SEQUENTIAL}),
listed AS (SELECT DISTINCT upper(rtrim(entity_value)) AS k FROM watchlist WHERE entity_type = 'PAN'),
listed_acct AS (SELECT a.account_no FROM bank_account a JOIN account_holder c USING (customer_id)
                WHERE upper(rtrim(c.pan_number)) IN (SELECT k FROM listed)),
v AS ({_VALIDATION}), c AS ({_ACCOUNT_CHECKS})
SELECT r.request_id,
       CASE WHEN coalesce(v.reason, c.reason) IS NOT NULL THEN 'REJECTED'
            WHEN seq.decision = 'BLOCKED' THEN 'BLOCKED'
            WHEN r.amount >= 5000000 OR r.from_account_no IN (SELECT account_no FROM listed_acct) THEN 'BLOCKED'
            ELSE 'ACCEPTED' END AS decision,
       CASE WHEN coalesce(v.reason, c.reason) IS NOT NULL THEN coalesce(v.reason, c.reason)
            WHEN seq.decision = 'BLOCKED' THEN 'DAILY_LIMIT'
            WHEN r.amount >= 5000000 OR r.from_account_no IN (SELECT account_no FROM listed_acct) THEN 'AML' END AS reason,
       coalesce(r.transaction_type, 'TRANSFER') AS transaction_type, r.from_account_no, r.to_account_no, r.amount
FROM {DISTINCT_REQUESTS} r LEFT JOIN v USING (request_id) LEFT JOIN c USING (request_id)
LEFT JOIN seq USING (request_id)
"""

TRANSFER_FINAL_DECISION_SQL = f"SELECT request_id, decision, reason, transaction_type FROM ({_FINAL})"

LEDGER_BALANCES_SQL = f"""
WITH d AS ({_FINAL}),
moves AS (SELECT from_account_no AS account_no, -amount AS delta FROM d WHERE decision = 'ACCEPTED'
          UNION ALL SELECT to_account_no, amount FROM d WHERE decision = 'ACCEPTED'),
m AS (SELECT account_no, sum(delta) AS moved FROM moves GROUP BY account_no)
SELECT a.account_no, a.balance, a.balance + coalesce(m.moved, 0) AS new_balance, coalesce(m.moved, 0) AS moved
FROM bank_account a LEFT JOIN m USING (account_no)
"""
