"""DuckDB statement, used by the tests as an independent check, for outflows of inactive accounts."""

INACTIVE_ACCOUNT_OUTFLOWS_SQL = """
WITH c AS (
  SELECT record_id, log_id, logged_at,
         CASE WHEN operation = 'DELETE' THEN 'CLOSED' WHEN json_valid(new_values) THEN json_extract_string(new_values, '$.status') END AS new_status,
         CASE WHEN json_valid(old_values) THEN json_extract_string(old_values, '$.status') END AS old_status
  FROM audit_trail WHERE table_name = 'Account'),
t AS (
  SELECT DISTINCT x.transaction_id, x.from_account_no, x.amount, x.transaction_timestamp, a.status AS stored
  FROM txn_log x JOIN bank_account a ON a.account_no = x.from_account_no WHERE x.transaction_status NOT IN ('BLOCKED', 'FAILED')),
s AS (
  SELECT t.*, max(struct_pack(a := c.logged_at, l := c.log_id, s := c.new_status)) FILTER (c.logged_at <= t.transaction_timestamp AND c.new_status IS NOT NULL) AS back,
         min(struct_pack(a := c.logged_at, l := c.log_id, s := c.old_status)) FILTER (c.logged_at > t.transaction_timestamp AND c.old_status IS NOT NULL) AS ahead
  FROM t LEFT JOIN c ON c.record_id = CAST(t.from_account_no AS VARCHAR) GROUP BY ALL)
SELECT transaction_id, from_account_no, amount, transaction_timestamp, coalesce(back.s, ahead.s, stored) AS account_status,
       CASE WHEN back IS NOT NULL THEN back.l WHEN ahead IS NOT NULL THEN ahead.l END AS log_id
FROM s WHERE coalesce(back.s, ahead.s, stored) <> 'ACTIVE'
"""
