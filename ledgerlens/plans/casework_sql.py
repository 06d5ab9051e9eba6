"""DuckDB statements, used by the tests as independent checks, for the casework reports."""

from .aml.rules_sql import ALERT_SCORING_SQL
from .changes_sql import ALERT_TRIAGE_MERGE_SQL

_TXNS = "(SELECT DISTINCT ON (transaction_id) * FROM txn_log)"

AML_CASE_BUILD_SQL = f"""
SELECT a.customer_id, a.alert_type, CAST(a.alert_ts AS DATE) AS case_date,
       CASE min(CASE a.severity WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 3 ELSE 4 END)
         WHEN 1 THEN 'CRITICAL' WHEN 2 THEN 'HIGH' WHEN 3 THEN 'MEDIUM' ELSE 'LOW' END AS severity,
       count(*) AS alert_count, min(a.alert_ts) AS first_alert_ts, max(a.alert_ts) AS last_alert_ts,
       list(a.trigger_txn_id ORDER BY a.trigger_txn_id) AS trigger_txn_ids, sum(t.amount) AS total_amount
FROM ({ALERT_SCORING_SQL}) a LEFT JOIN {_TXNS} t ON t.transaction_id = a.trigger_txn_id
GROUP BY a.customer_id, a.alert_type, CAST(a.alert_ts AS DATE)
"""

ALERT_OUTCOME_REPORT_SQL = f"""
WITH m AS (SELECT a.alert_type, a.alert_timestamp, t.status, t.resolved_at FROM ({ALERT_TRIAGE_MERGE_SQL}) t JOIN aml_alert a USING (alert_no))
SELECT alert_type, strftime(alert_timestamp, '%Y-%m') AS year_month, count(*) AS alert_count,
       count(*) FILTER (status IN ('OPEN', 'UNDER_REVIEW')) AS pending_count, count(*) FILTER (status = 'RESOLVED') AS resolved_count,
       count(*) FILTER (status = 'FALSE_POSITIVE') AS false_positive_count,
       count(*) FILTER (status = 'FALSE_POSITIVE') / nullif(count(*) FILTER (status IN ('RESOLVED', 'FALSE_POSITIVE')), 0) AS false_positive_rate,
       avg(date_diff('day', alert_timestamp, resolved_at)) FILTER (status IN ('RESOLVED', 'FALSE_POSITIVE')) AS avg_days_to_resolve
FROM m GROUP BY 1, 2
"""

WATCHLIST_EXPOSURE_SQL = f"""
WITH pans AS (SELECT DISTINCT upper(rtrim(entity_value)) AS p FROM watchlist WHERE entity_type = 'PAN'),
own AS (SELECT a.account_no, a.customer_id, upper(rtrim(c.pan_number)) AS p FROM bank_account a JOIN account_holder c USING (customer_id)),
numbers AS (SELECT trim(entity_value) AS n FROM watchlist WHERE entity_type = 'ACCOUNT'
            UNION SELECT CAST(account_no AS VARCHAR) FROM own WHERE p IN (SELECT p FROM pans)),
t AS (SELECT * FROM {_TXNS} WHERE transaction_status = 'COMPLETED' AND from_account_no IS NOT NULL AND to_account_no IS NOT NULL),
d AS (SELECT from_account_no AS mine, to_account_no AS other, amount AS sent, 0 AS got, transaction_timestamp AS ts FROM t
      UNION ALL SELECT to_account_no, from_account_no, 0, amount, transaction_timestamp FROM t)
SELECT o.customer_id, d.other AS listed_account_no, count(*) AS txn_count, sum(sent) AS total_sent, sum(got) AS total_received,
       min(ts) AS first_at, max(ts) AS last_at
FROM d JOIN own o ON o.account_no = d.mine LEFT JOIN bank_account l ON l.account_no = d.other
WHERE CAST(d.other AS VARCHAR) IN (SELECT n FROM numbers) AND l.customer_id IS DISTINCT FROM o.customer_id
GROUP BY 1, 2
"""

CASH_TRANSACTION_REPORT_SQL = f"""
WITH s AS (
  SELECT a.customer_id, strftime(t.transaction_timestamp, '%Y-%m') AS year_month,
         count(*) FILTER (from_account_no IS NULL) AS deposit_count, coalesce(sum(amount) FILTER (from_account_no IS NULL), 0) AS cash_in,
         count(*) FILTER (to_account_no IS NULL) AS withdrawal_count, coalesce(sum(amount) FILTER (to_account_no IS NULL), 0) AS cash_out
  FROM {_TXNS} t JOIN bank_account a ON a.account_no = coalesce(t.from_account_no, t.to_account_no)
  WHERE transaction_status = 'COMPLETED' AND (from_account_no IS NULL OR to_account_no IS NULL) GROUP BY 1, 2)
SELECT s.*, c.full_name, c.pan_number, CASE WHEN cash_in >= 1000000 OR cash_out >= 1000000 THEN 1 ELSE 0 END AS reportable
FROM s LEFT JOIN account_holder c USING (customer_id)
"""

ACCOUNT_MONTHLY_STATEMENT_SQL = f"""
WITH t AS (SELECT *, date_trunc('month', transaction_timestamp) AS m FROM {_TXNS} WHERE transaction_status = 'COMPLETED'),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM t),
s AS (SELECT a.account_no, a.balance, months.m, coalesce(sum(t.amount) FILTER (t.to_account_no = a.account_no), 0) AS total_in,
             coalesce(sum(t.amount) FILTER (t.from_account_no = a.account_no), 0) AS total_out, count(t.transaction_id) AS txn_count
      FROM bank_account a CROSS JOIN months LEFT JOIN (SELECT *, unnest(list_distinct([from_account_no, to_account_no])) AS acct FROM t) t
        ON t.acct = a.account_no AND t.m = months.m GROUP BY a.account_no, a.balance, months.m),
c AS (SELECT *, balance - coalesce(sum(total_in - total_out) OVER (PARTITION BY account_no ORDER BY m DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS closing_balance FROM s)
SELECT account_no, strftime(m, '%Y-%m') AS year_month, closing_balance - total_in + total_out AS opening_balance, total_in, total_out, closing_balance, txn_count
FROM c
"""
