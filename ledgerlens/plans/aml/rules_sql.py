"""DuckDB statements, used by the tests as independent checks, for the AML rules, written as brute-force joins.

Each statement restates a rule without windows: the judged transaction is
joined to every row of the same account inside its time range and the
aggregates are taken per judged row.  Tests run them over the same Parquet
files, registered as views under the table names, and compare results.
Timestamps are compared in UTC.
"""

# Screened feed: copies removed, sender's owner, provisional and effective status.
SCREENED_CTE = """
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id) AS _rn FROM txn_log) WHERE _rn = 1),
listed AS (SELECT DISTINCT upper(rtrim(entity_value)) AS k FROM watchlist WHERE entity_type = 'PAN'),
owners AS (
  SELECT a.account_no, a.customer_id, c.pan_number,
         upper(rtrim(c.pan_number)) IN (SELECT k FROM listed) AS pan_listed
  FROM bank_account a JOIN account_holder c ON c.customer_id = a.customer_id),
s AS (
  SELECT t.transaction_id, t.from_account_no, t.to_account_no, t.amount, t.transaction_status,
         t.transaction_timestamp AS ts, o.customer_id, o.pan_number,
         o.customer_id IS NOT NULL AS scored,
         coalesce(o.pan_listed, false) AS pan_listed,
         (o.customer_id IS NOT NULL AND t.amount >= 5000000) AS large,
         CASE WHEN o.customer_id IS NOT NULL AND t.amount >= 5000000 THEN 'BLOCKED'
              ELSE t.transaction_status END AS prov_status,
         CASE WHEN o.customer_id IS NOT NULL AND (t.amount >= 5000000 OR o.pan_listed) THEN 'BLOCKED'
              ELSE t.transaction_status END AS eff_status
  FROM t LEFT JOIN owners o ON o.account_no = t.from_account_no)
"""

# Account legs: one row per (account, transaction) for each side, self-transfers on both sides.
LEGS_CTE = """
legs AS (
  SELECT from_account_no AS acct, 'out' AS dir, * FROM s WHERE from_account_no IS NOT NULL
  UNION ALL
  SELECT to_account_no AS acct, 'in' AS dir, * FROM s WHERE to_account_no IS NOT NULL)
"""

LARGE_TRANSACTION_ALERTS_SQL = f"""
WITH {SCREENED_CTE}
SELECT 'LARGE_TRANSACTION' AS alert_type,
       CASE WHEN amount >= 5000000 THEN 'CRITICAL' ELSE 'HIGH' END AS severity,
       transaction_id AS trigger_txn_id, transaction_id, customer_id,
       from_account_no AS account_no, amount, ts AS alert_ts
FROM s WHERE scored AND amount >= 1000000
"""

BLACKLIST_ALERTS_SQL = f"""
WITH {SCREENED_CTE}
SELECT 'BLACKLIST_MATCH' AS alert_type, 'CRITICAL' AS severity, transaction_id AS trigger_txn_id,
       transaction_id, customer_id, from_account_no AS account_no, pan_number, ts AS alert_ts
FROM s WHERE scored AND pan_listed
"""

STRUCTURING_ALERTS_SQL = f"""
WITH {SCREENED_CTE},
w AS (
  SELECT r.transaction_id, count(*) AS n, sum(o.amount) AS total, max(o.amount) AS mx
  FROM s r JOIN s o
    ON o.from_account_no = r.from_account_no
   AND o.ts BETWEEN r.ts - INTERVAL 24 HOUR AND r.ts
  WHERE r.scored
    AND (CASE WHEN o.transaction_id = r.transaction_id THEN o.prov_status ELSE o.eff_status END)
        IN ('COMPLETED', 'PENDING')
  GROUP BY r.transaction_id)
SELECT 'STRUCTURING' AS alert_type, 'CRITICAL' AS severity, r.transaction_id AS trigger_txn_id,
       CAST(NULL AS BIGINT) AS transaction_id, r.customer_id, r.from_account_no AS account_no,
       w.n AS txn_count, w.total AS total_24h, w.mx AS max_single, r.ts AS alert_ts
FROM s r JOIN w ON w.transaction_id = r.transaction_id
WHERE w.n >= 3 AND w.total >= 1000000 AND w.mx < 1000000
"""

VELOCITY_ALERTS_SQL = f"""
WITH {SCREENED_CTE},
pick AS (
  SELECT r.transaction_id, arg_max(p.profile_id, p.window_end) AS profile_id
  FROM s r JOIN behavior_profile p
    ON p.customer_id = r.customer_id AND p.window_end <= CAST(r.ts AS DATE)
  WHERE r.scored
  GROUP BY r.transaction_id),
z AS (
  SELECT r.*, p.avg_txn_amount AS profile_avg, p.stddev_txn_amount AS profile_std,
         round(CAST(r.amount - p.avg_txn_amount AS DECIMAL(38, 4)) / p.stddev_txn_amount, 4) AS z_score
  FROM s r JOIN pick USING (transaction_id) JOIN behavior_profile p USING (profile_id)
  WHERE p.stddev_txn_amount > 0)
SELECT 'VELOCITY_SPIKE' AS alert_type, 'HIGH' AS severity, transaction_id AS trigger_txn_id,
       CAST(NULL AS BIGINT) AS transaction_id, customer_id, amount, profile_avg, profile_std,
       z_score, ts AS alert_ts
FROM z WHERE z_score > 3.0
"""

_RAPID_FLOWS = f"""
WITH {SCREENED_CTE}, {LEGS_CTE},
judged AS ({{judged}}),
flows AS (
  SELECT j.transaction_id, j.b,
         sum(CASE WHEN l.dir = 'in'
                   AND (CASE WHEN l.transaction_id = j.transaction_id THEN l.prov_status ELSE l.eff_status END)
                       = 'COMPLETED' THEN l.amount END) AS inflow,
         sum(CASE WHEN l.dir = 'out'
                   AND (CASE WHEN l.transaction_id = j.transaction_id THEN l.prov_status ELSE l.eff_status END)
                       IN ('COMPLETED', 'PENDING') THEN l.amount END) AS outflow
  FROM judged j JOIN legs l ON l.acct = j.b AND l.ts BETWEEN j.ts - INTERVAL 2 HOUR AND j.ts
  GROUP BY j.transaction_id, j.b)
"""

RAPID_MOVEMENT_ALERTS_SQL = _RAPID_FLOWS.format(judged="""
  SELECT r.transaction_id, r.to_account_no AS b, r.ts, ba.customer_id AS owner
  FROM s r JOIN bank_account ba ON ba.account_no = r.to_account_no WHERE r.scored""") + """
SELECT 'RAPID_MOVEMENT' AS alert_type, 'CRITICAL' AS severity, j.transaction_id AS trigger_txn_id,
       CAST(NULL AS BIGINT) AS transaction_id, j.owner AS customer_id, j.b AS account_no,
       f.inflow AS inflow_2h, f.outflow AS outflow_2h, round(f.outflow / f.inflow, 2) AS ratio,
       j.ts AS alert_ts
FROM judged j JOIN flows f ON f.transaction_id = j.transaction_id AND f.b = j.b
WHERE f.inflow >= 500000 AND f.outflow IS NOT NULL
  AND round(CAST(f.outflow AS DECIMAL(38, 10)) / f.inflow, 2) >= 0.80
"""

RAPID_MOVEMENT_ANY_LEG_ALERTS_SQL = _RAPID_FLOWS.format(judged="""
  SELECT DISTINCT l.transaction_id, l.acct AS b, l.ts, c.customer_id AS owner
  FROM legs l JOIN bank_account ba ON ba.account_no = l.acct
  LEFT JOIN account_holder c ON c.customer_id = ba.customer_id""") + """
SELECT 'RAPID_MOVEMENT' AS alert_type, 'CRITICAL' AS severity, j.transaction_id AS trigger_txn_id,
       j.owner AS customer_id, j.b AS account_no,
       f.inflow AS inflow_2h, f.outflow AS outflow_2h, round(f.outflow / f.inflow, 2) AS ratio,
       j.ts AS alert_ts
FROM judged j JOIN flows f ON f.transaction_id = j.transaction_id AND f.b = j.b
WHERE f.inflow >= 500000 AND f.outflow IS NOT NULL
  AND round(CAST(f.outflow AS DECIMAL(38, 10)) / f.inflow, 2) >= 0.80
"""

DORMANT_ALERTS_SQL = f"""
WITH {SCREENED_CTE},
touch AS (
  SELECT from_account_no AS acct, transaction_id, ts, eff_status FROM s WHERE from_account_no IS NOT NULL
  UNION
  SELECT to_account_no, transaction_id, ts, eff_status FROM s WHERE to_account_no IS NOT NULL),
last AS (
  SELECT r.transaction_id, max(o.ts) AS last_activity
  FROM s r JOIN touch o
    ON o.acct = r.from_account_no AND o.ts <= r.ts AND o.transaction_id <> r.transaction_id
   AND o.eff_status = 'COMPLETED'
  WHERE r.scored AND r.amount >= 100000
  GROUP BY r.transaction_id)
SELECT 'DORMANT_ACTIVATED' AS alert_type, 'HIGH' AS severity, r.transaction_id AS trigger_txn_id,
       r.transaction_id, r.customer_id, r.from_account_no AS account_no, r.amount, l.last_activity,
       CAST(date_diff('day', CAST(l.last_activity AS DATE), CAST(r.ts AS DATE)) AS INTEGER) AS days_dormant,
       r.ts AS alert_ts
FROM s r JOIN last l USING (transaction_id)
WHERE date_diff('day', CAST(l.last_activity AS DATE), CAST(r.ts AS DATE)) >= 90
"""

EFFECTIVE_STATUS_SQL = f"""
WITH {SCREENED_CTE}
SELECT transaction_id, transaction_status AS stored_status, eff_status AS effective_status,
       CAST(large OR pan_listed AS INTEGER) AS blocked_by_rule
FROM s
"""

ACCOUNT_SUSPENSION_SQL = f"""
WITH {SCREENED_CTE}
SELECT a.account_no,
       CASE WHEN a.account_no IN (SELECT from_account_no FROM s WHERE large) THEN 'SUSPENDED' ELSE a.status END AS status,
       CAST(a.account_no IN (SELECT from_account_no FROM s WHERE large) AS INTEGER) AS suspended
FROM bank_account a
"""

CUSTOMER_RISK_UPDATE_SQL = f"""
WITH structuring AS ({STRUCTURING_ALERTS_SQL}),
n AS (SELECT customer_id, count(*) AS n FROM structuring GROUP BY customer_id)
SELECT c.customer_id,
       CASE WHEN coalesce(n.n, 0) > 0 THEN least(c.risk_score + 30 * n.n, 100) ELSE c.risk_score END AS risk_score,
       CASE WHEN coalesce(n.n, 0) > 0 THEN 1 ELSE c.is_flagged END AS is_flagged,
       coalesce(n.n, 0) AS structuring_alerts
FROM account_holder c LEFT JOIN n USING (customer_id)
"""

_ALERT_UNION = f"""
SELECT alert_type, severity, trigger_txn_id, transaction_id, customer_id, account_no, amount, alert_ts
FROM ({LARGE_TRANSACTION_ALERTS_SQL})
UNION ALL SELECT alert_type, severity, trigger_txn_id, transaction_id, customer_id, account_no, NULL, alert_ts
FROM ({STRUCTURING_ALERTS_SQL})
UNION ALL SELECT alert_type, severity, trigger_txn_id, transaction_id, customer_id, NULL, amount, alert_ts
FROM ({VELOCITY_ALERTS_SQL})
UNION ALL SELECT alert_type, severity, trigger_txn_id, transaction_id, customer_id, account_no, NULL, alert_ts
FROM ({RAPID_MOVEMENT_ALERTS_SQL})
UNION ALL SELECT alert_type, severity, trigger_txn_id, transaction_id, customer_id, account_no, amount, alert_ts
FROM ({DORMANT_ALERTS_SQL})
UNION ALL SELECT alert_type, severity, trigger_txn_id, transaction_id, customer_id, account_no, NULL, alert_ts
FROM ({BLACKLIST_ALERTS_SQL})
"""

ALERT_SCORING_SQL = f"""
SELECT sha256(alert_type || ':' || CAST(trigger_txn_id AS VARCHAR)) AS alert_id, *
FROM ({_ALERT_UNION})
"""

ALERTS_OF_TRANSFER_SQL = f"""
SELECT * FROM (
  SELECT transaction_id, alert_type, severity,
         CAST(row_number() OVER (PARTITION BY transaction_id ORDER BY
              CASE alert_type WHEN 'BLACKLIST_MATCH' THEN 1 WHEN 'DORMANT_ACTIVATED' THEN 2
                              WHEN 'RAPID_MOVEMENT' THEN 3 WHEN 'VELOCITY_SPIKE' THEN 4
                              WHEN 'STRUCTURING' THEN 5 ELSE 6 END) AS INTEGER) AS rank
  FROM ({_ALERT_UNION}) WHERE transaction_id IS NOT NULL) WHERE rank <= 5
"""

LARGE_AND_BLACKLIST_ALERTS_SQL = f"""
SELECT alert_type, severity, trigger_txn_id, customer_id, account_no, amount, alert_ts
FROM ({LARGE_TRANSACTION_ALERTS_SQL})
UNION ALL
SELECT alert_type, severity, trigger_txn_id, customer_id, account_no, CAST(NULL AS DECIMAL(15, 2)), alert_ts
FROM ({BLACKLIST_ALERTS_SQL})
"""

STRUCTURING_AND_DORMANT_ALERTS_SQL = f"""
SELECT alert_type, severity, trigger_txn_id, customer_id, account_no, alert_ts FROM ({STRUCTURING_ALERTS_SQL})
UNION ALL
SELECT alert_type, severity, trigger_txn_id, customer_id, account_no, alert_ts FROM ({DORMANT_ALERTS_SQL})
"""

RAPID_MOVEMENT_STREAM_SQL = f"""
SELECT trigger_txn_id, customer_id, account_no, inflow_2h, outflow_2h, alert_ts FROM ({RAPID_MOVEMENT_ALERTS_SQL})
"""

VELOCITY_STREAM_SQL = f"""
SELECT trigger_txn_id, customer_id, z_score, alert_ts FROM ({VELOCITY_ALERTS_SQL})
"""


def _at_factor(statement: str, factor: str, *limits: str) -> str:
    """A rule's statement with its money limits multiplied."""
    for limit in limits:
        statement = statement.replace(limit, f"{limit} * {factor}")
    return statement


_BACKTEST_ALERTS = " UNION ALL ".join(
    f"SELECT alert_type, customer_id, CAST({factor} AS DECIMAL(4, 2)) AS factor FROM ({_at_factor(statement, factor, *limits)})"
    for factor in ("0.5", "0.8", "1", "1.25", "2")
    for statement, limits in (
        (LARGE_TRANSACTION_ALERTS_SQL, ["scored AND amount >= 1000000"]),
        (STRUCTURING_ALERTS_SQL, ["w.total >= 1000000", "w.mx < 1000000"]),
        (RAPID_MOVEMENT_ALERTS_SQL, ["f.inflow >= 500000"]),
        (DORMANT_ALERTS_SQL, ["r.amount >= 100000"])))

THRESHOLD_BACKTEST_SQL = f"""
WITH found AS ({_BACKTEST_ALERTS}),
grid AS (
  SELECT alert_type, CAST(factor AS DECIMAL(4, 2)) AS factor
  FROM (SELECT unnest(['LARGE_TRANSACTION', 'STRUCTURING', 'RAPID_MOVEMENT', 'DORMANT_ACTIVATED']) AS alert_type),
       (SELECT unnest([0.5, 0.8, 1, 1.25, 2]) AS factor)),
who AS (SELECT DISTINCT alert_type, factor, customer_id FROM found WHERE customer_id IS NOT NULL)
SELECT g.alert_type, g.factor,
       (SELECT count(*) FROM found f WHERE f.alert_type = g.alert_type AND f.factor = g.factor) AS alert_count,
       (SELECT count(*) FROM who w WHERE w.alert_type = g.alert_type AND w.factor = g.factor) AS customer_count,
       (SELECT count(*) FROM who w WHERE w.alert_type = g.alert_type AND w.factor = g.factor
          AND (w.alert_type, w.customer_id) NOT IN (SELECT (alert_type, customer_id) FROM who WHERE factor = 1)) AS customers_gained,
       (SELECT count(*) FROM who w WHERE w.alert_type = g.alert_type AND w.factor = 1
          AND (w.alert_type, g.factor, w.customer_id) NOT IN (SELECT (alert_type, factor, customer_id) FROM who)) AS customers_lost
FROM grid g
"""
