"""DuckDB statements, used by the tests as independent checks, for the triage change feed queries."""

_CHANGES = "(SELECT DISTINCT triage_id, alert_no, new_status, employee_id, changed_at FROM alert_triage)"

ALERT_TRIAGE_LATEST_SQL = f"""
SELECT alert_no, triage_id, new_status, employee_id, changed_at, changes FROM (
  SELECT *, row_number() OVER (PARTITION BY alert_no ORDER BY changed_at DESC, triage_id DESC) AS rn,
         count(*) OVER (PARTITION BY alert_no) AS changes
  FROM {_CHANGES}) WHERE rn = 1
"""

ALERT_TRIAGE_MERGE_SQL = f"""
WITH latest AS ({ALERT_TRIAGE_LATEST_SQL})
SELECT a.alert_no,
       CASE WHEN l.triage_id IS NOT NULL THEN l.new_status ELSE a.status END AS status,
       CASE WHEN l.triage_id IS NOT NULL THEN l.employee_id ELSE a.assigned_to END AS assigned_to,
       CASE WHEN l.triage_id IS NOT NULL AND l.new_status IN ('RESOLVED', 'FALSE_POSITIVE') THEN l.changed_at
            ELSE a.resolved_at END AS resolved_at
FROM aml_alert a LEFT JOIN latest l ON l.alert_no = a.alert_no
"""

ACCOUNT_OPENING_SQL = """
WITH o AS (SELECT * FROM manager_request WHERE action = 'OPEN_ACCOUNT'),
s AS (
  SELECT o.*, c.branch_id AS cust_branch,
         CASE WHEN regexp_full_match(o.account_no, '[0-9]{12}') THEN CAST(o.account_no AS BIGINT) END AS num,
         CASE WHEN o.customer_id IS NULL OR o.account_type IS NULL OR o.account_no IS NULL THEN 'MISSING_FIELDS'
              WHEN NOT regexp_full_match(o.account_no, '[0-9]{12}') THEN 'BAD_ACCOUNT_NO'
              WHEN c.customer_id IS NULL THEN 'NO_CUSTOMER'
              WHEN CAST(o.account_no AS BIGINT) IN (SELECT account_no FROM bank_account) THEN 'DUPLICATE' END AS pre
  FROM o LEFT JOIN account_holder c ON c.customer_id = o.customer_id),
r AS (
  SELECT *, coalesce(pre, CASE WHEN row_number() OVER (PARTITION BY num, pre IS NULL
                                                       ORDER BY requested_at, request_id) > 1
                               THEN 'DUPLICATE' END) AS reason
  FROM s)
SELECT request_id, CASE WHEN reason IS NULL THEN 'ACCEPTED' ELSE 'REJECTED' END AS outcome, reason,
       num AS account_no, CAST(coalesce(opening_deposit, 0) AS DECIMAL(15, 2)) AS balance,
       CAST(coalesce(daily_limit, 200000) AS DECIMAL(15, 2)) AS daily_limit, cust_branch AS branch_id,
       CASE WHEN reason IS NULL AND coalesce(opening_deposit, 0) > 0 THEN 1 ELSE 0 END AS deposit_txn
FROM r
"""

_STATUS_EVENTS = """
WITH e AS (
  SELECT r.request_id, r.action, r.requested_at, a.status AS init_status, a.balance,
         CASE WHEN regexp_full_match(r.account_no, '[0-9]+') THEN TRY_CAST(r.account_no AS BIGINT) END AS acct
  FROM manager_request r
  LEFT JOIN bank_account a
    ON a.account_no = CASE WHEN regexp_full_match(r.account_no, '[0-9]+') THEN TRY_CAST(r.account_no AS BIGINT) END
  WHERE r.action IN ({actions})),
s AS (
  SELECT *, CASE WHEN init_status IS NULL THEN NULL
                 WHEN action = 'FREEZE_ACCOUNT' THEN 'FROZEN' WHEN action = 'UNFREEZE_ACCOUNT' THEN 'ACTIVE'
                 WHEN action = 'CLOSE_ACCOUNT' AND balance <= 0 THEN 'CLOSED' END AS sets
  FROM e),
o AS (
  SELECT *, CASE WHEN init_status IS NOT NULL THEN coalesce(
              last_value(sets IGNORE NULLS) OVER (PARTITION BY acct ORDER BY requested_at, request_id
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
              init_status) END AS old_status
  FROM s)
"""

ACCOUNT_CLOSING_SQL = _STATUS_EVENTS.format(actions="'CLOSE_ACCOUNT'") + """
SELECT request_id,
       CASE WHEN init_status IS NULL THEN 'NOT_FOUND' WHEN old_status = 'CLOSED' THEN 'ALREADY_CLOSED'
            WHEN balance > 0 THEN 'NONZERO_BALANCE' ELSE 'CLOSED' END AS outcome, old_status
FROM o
"""

ACCOUNT_FREEZE_TOGGLE_SQL = _STATUS_EVENTS.format(actions="'FREEZE_ACCOUNT', 'UNFREEZE_ACCOUNT'") + """
SELECT request_id, CASE WHEN init_status IS NULL THEN 'NOT_FOUND' ELSE 'APPLIED' END AS outcome, old_status,
       sets AS new_status
FROM o
"""

AUDIT_JSON_CHANGES_SQL = """
WITH d AS (
  SELECT log_id, table_name, record_id, logged_at,
         CASE WHEN json_valid(old_values) AND json_type(old_values) = 'OBJECT' THEN old_values END AS o,
         CASE WHEN json_valid(new_values) AND json_type(new_values) = 'OBJECT' THEN new_values END AS n
  FROM audit_trail),
k AS (SELECT log_id, unnest(json_keys(o)) AS field FROM d WHERE o IS NOT NULL
      UNION SELECT log_id, unnest(json_keys(n)) FROM d WHERE n IS NOT NULL)
SELECT d.log_id, d.table_name, d.record_id, k.field,
       json_extract_string(d.o, '$."' || k.field || '"') AS old_value,
       json_extract_string(d.n, '$."' || k.field || '"') AS new_value, d.logged_at
FROM k JOIN d USING (log_id)
"""

CUSTOMER_REGISTRATION_SQL = """
WITH RECURSIVE regs AS (
  SELECT row_number() OVER (ORDER BY requested_at, request_id) AS rn, *,
         (customer_id IS NULL OR full_name IS NULL OR email IS NULL OR pan_number IS NULL) AS missing,
         ['id:' || upper(rtrim(customer_id)), 'email:' || upper(rtrim(email)),
          'pan:' || upper(rtrim(pan_number))] AS keys
  FROM manager_request WHERE action = 'REGISTER_CUSTOMER'),
existing AS (
  SELECT list('id:' || upper(rtrim(customer_id))) || list('email:' || upper(rtrim(email)))
         || list('pan:' || upper(rtrim(pan_number))) AS taken
  FROM account_holder),
fold AS (
  SELECT 0 AS rn, (SELECT taken FROM existing) AS taken, CAST(NULL AS VARCHAR) AS reason
  UNION ALL
  SELECT r.rn,
         CASE WHEN NOT r.missing AND NOT list_has_any(f.taken, r.keys) THEN list_concat(f.taken, r.keys)
              ELSE f.taken END,
         CASE WHEN r.missing THEN 'MISSING_FIELDS' WHEN list_has_any(f.taken, r.keys) THEN 'DUPLICATE' END
  FROM fold f JOIN regs r ON r.rn = f.rn + 1)
SELECT r.request_id, CASE WHEN f.reason IS NULL THEN 'ACCEPTED' ELSE 'REJECTED' END AS outcome, f.reason,
       r.customer_id, upper(r.pan_number) AS pan_number, coalesce(r.dob, DATE '1990-01-01') AS dob,
       coalesce(s.branch_id, 1) AS branch_id
FROM fold f JOIN regs r ON r.rn = f.rn
LEFT JOIN staff s ON s.employee_id = r.employee_id
"""
