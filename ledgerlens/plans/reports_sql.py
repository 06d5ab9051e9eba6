"""DuckDB statements, used by the tests as independent checks, for the operational reports."""

DISTINCT_TXNS = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id) AS _rn FROM txn_log) WHERE _rn = 1)"

CUSTOMER_ACCOUNTS_REPORT_SQL = """
SELECT a.customer_id, a.account_no, a.account_type, a.balance, a.status, b.branch_name, b.ifsc_code,
       CAST(row_number() OVER (PARTITION BY a.customer_id ORDER BY a.created_at DESC, a.account_no) AS INTEGER) AS position
FROM bank_account a JOIN branch_office b ON b.branch_id = a.branch_id
"""

ACCOUNT_SUMMARY_VIEW_SQL = """
SELECT a.account_no, a.account_type, a.balance, a.status, a.daily_limit, c.full_name AS customer_name,
       a.customer_id, b.branch_name, b.ifsc_code
FROM bank_account a JOIN account_holder c ON c.customer_id = a.customer_id
JOIN branch_office b ON b.branch_id = a.branch_id
"""

ACCOUNTS_WITH_OWNER_SQL = """
SELECT a.account_no, a.account_type, a.balance, a.status, a.daily_limit, a.created_at, a.customer_id,
       c.full_name AS customer_name, c.pan_number AS customer_pan, b.branch_name,
       CAST(row_number() OVER (ORDER BY a.created_at DESC, a.account_no) AS INTEGER) AS position
FROM bank_account a JOIN account_holder c ON c.customer_id = a.customer_id
JOIN branch_office b ON b.branch_id = a.branch_id
"""

BRANCH_LIST_SQL = """
SELECT branch_id, branch_name, ifsc_code, city, state,
       CAST(row_number() OVER (ORDER BY branch_name, branch_id) AS INTEGER) AS position
FROM branch_office
"""

CUSTOMER_RISK_MONITOR_SQL = """
WITH acc AS (SELECT customer_id, count(*) AS n FROM bank_account GROUP BY customer_id),
     al AS (SELECT customer_id, count(*) AS n FROM aml_alert GROUP BY customer_id)
SELECT c.customer_id, c.full_name, c.risk_score, c.is_flagged, b.branch_name,
       coalesce(acc.n, 0) AS account_count, coalesce(al.n, 0) AS alert_count,
       CAST(row_number() OVER (ORDER BY c.risk_score DESC, c.created_at DESC, c.customer_id) AS INTEGER) AS position
FROM account_holder c LEFT JOIN branch_office b ON b.branch_id = c.branch_id
LEFT JOIN acc ON acc.customer_id = c.customer_id LEFT JOIN al ON al.customer_id = c.customer_id
"""

DASHBOARD_COUNTERS_SQL = f"""
SELECT (SELECT count(*) FROM aml_alert WHERE status = 'OPEN') AS open_alerts,
       (SELECT count(*) FROM aml_alert WHERE status = 'OPEN' AND severity = 'CRITICAL') AS crit_alerts,
       (SELECT count(*) FROM account_holder WHERE is_flagged = 1) AS flagged_custs,
       (SELECT count(*) FROM {DISTINCT_TXNS} WHERE transaction_status = 'BLOCKED') AS blocked_txns,
       (SELECT count(*) FROM {DISTINCT_TXNS}) AS total_txns,
       (SELECT count(*) FROM account_holder) AS total_customers,
       (SELECT count(*) FROM bank_account) AS total_accounts,
       (SELECT count(*) FROM bank_account WHERE status = 'ACTIVE') AS active_accounts
"""

_ALERT_DETAILS = f"""
SELECT al.*, c.full_name AS customer_name, c.pan_number, c.risk_score, t.amount, t.transaction_type,
       t.transaction_timestamp,
       CASE al.severity WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 3 WHEN 'LOW' THEN 4 ELSE 0 END AS sev
FROM aml_alert al JOIN account_holder c ON c.customer_id = al.customer_id
LEFT JOIN {DISTINCT_TXNS} t ON t.transaction_id = al.transaction_id
"""

ALERT_QUEUE_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sev, alert_timestamp DESC, alert_no DESC) AS INTEGER) AS position,
         alert_no, transaction_id, customer_id, alert_type, severity, status, alert_timestamp, customer_name,
         pan_number, risk_score, amount, transaction_type
  FROM ({_ALERT_DETAILS})) WHERE position <= 100
"""

OPEN_ALERTS_VIEW_SQL = f"""
SELECT alert_no, alert_type, severity, description, alert_timestamp, customer_name, pan_number, risk_score,
       amount, transaction_type, transaction_timestamp,
       CAST(row_number() OVER (ORDER BY sev, alert_timestamp DESC, alert_no DESC) AS INTEGER) AS sort_rank
FROM ({_ALERT_DETAILS}) WHERE status = 'OPEN'
"""

TRANSACTIONS_WITH_PARTIES_SQL = f"""
WITH names AS (SELECT a.account_no, c.full_name FROM bank_account a JOIN account_holder c USING (customer_id)),
top AS (SELECT *, CAST(row_number() OVER (ORDER BY transaction_timestamp DESC, transaction_id DESC) AS INTEGER) AS position
        FROM {DISTINCT_TXNS})
SELECT position, transaction_id, from_account_no, to_account_no, amount, transaction_type, transaction_status,
       transaction_timestamp, f.full_name AS from_name, r.full_name AS to_name
FROM top LEFT JOIN names f ON f.account_no = top.from_account_no
LEFT JOIN names r ON r.account_no = top.to_account_no
WHERE position <= 100
"""

AUDIT_TRAIL_REPORT_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY logged_at DESC, log_id DESC) AS INTEGER) AS position,
         a.log_id, a.table_name, a.operation, a.record_id, a.changed_by, s.name AS employee_name,
         a.old_values, a.new_values, a.logged_at
  FROM audit_trail a LEFT JOIN staff s ON s.employee_id = a.changed_by) WHERE position <= 100
"""

TRANSACTION_LOOKUP_SQL = f"""
SELECT transaction_id, from_account_no, to_account_no, amount, coalesce(transaction_type, 'TRANSFER') AS transaction_type,
       trim(transaction_status) AS transaction_status, transaction_timestamp, coalesce(remarks, '') AS remarks
FROM {DISTINCT_TXNS} WHERE transaction_id = 1000
"""

_CUSTOMER_TOUCHES = f"""
SELECT DISTINCT a.customer_id, t.transaction_id, t.from_account_no, t.to_account_no, t.amount, t.transaction_type,
       t.transaction_status, t.transaction_timestamp, t.remarks
FROM {DISTINCT_TXNS} t JOIN bank_account a ON a.account_no = t.from_account_no OR a.account_no = t.to_account_no
"""

CUSTOMER_TRANSACTIONS_LATEST_SQL = f"""
SELECT * FROM (
  SELECT customer_id, transaction_id, from_account_no, to_account_no, amount,
         coalesce(transaction_type, 'TRANSFER') AS transaction_type, trim(transaction_status) AS transaction_status,
         transaction_timestamp, coalesce(remarks, '') AS remarks,
         CAST(row_number() OVER (PARTITION BY customer_id ORDER BY transaction_timestamp DESC, transaction_id DESC) AS INTEGER) AS position
  FROM ({_CUSTOMER_TOUCHES})) WHERE position <= 100
"""

CUSTOMER_360_SQL = f"""
WITH me AS (SELECT customer_id FROM account_holder WHERE customer_id = 'payrollcorp0'),
acc AS (SELECT * FROM bank_account WHERE customer_id IN (SELECT customer_id FROM me))
SELECT 'account' AS part, account_no AS ref, created_at AS ts FROM acc
UNION ALL
SELECT * FROM (SELECT 'alert', alert_no, alert_timestamp FROM aml_alert WHERE customer_id IN (SELECT customer_id FROM me)
               ORDER BY alert_timestamp DESC, alert_no DESC LIMIT 20)
UNION ALL
SELECT * FROM (SELECT DISTINCT 'transaction', t.transaction_id, t.transaction_timestamp
               FROM {DISTINCT_TXNS} t JOIN acc ON acc.account_no = t.from_account_no OR acc.account_no = t.to_account_no
               ORDER BY 3 DESC, 2 DESC LIMIT 30)
"""
