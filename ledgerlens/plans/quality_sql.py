"""DuckDB statements, used by the tests as independent checks, for the data-quality checks, spelled out per check."""

NOT_NULL_CHECKS_SQL = """
SELECT 'account_holder' AS table_name, 'NOT_NULL' AS check_name, c AS column_name, n AS violations FROM (
  UNPIVOT (SELECT count(*) - count(customer_id) AS customer_id, count(*) - count(branch_id) AS branch_id,
                  count(*) - count(full_name) AS full_name, count(*) - count(email) AS email,
                  count(*) - count(phone) AS phone, count(*) - count(address) AS address,
                  count(*) - count(city) AS city, count(*) - count(dob) AS dob,
                  count(*) - count(pan_number) AS pan_number, count(*) - count(risk_score) AS risk_score,
                  count(*) - count(is_flagged) AS is_flagged, count(*) - count(created_at) AS created_at
           FROM account_holder) ON COLUMNS(*) INTO NAME c VALUE n)
UNION ALL
SELECT 'bank_account', 'NOT_NULL', c, n FROM (
  UNPIVOT (SELECT count(*) - count(account_no) AS account_no, count(*) - count(customer_id) AS customer_id,
                  count(*) - count(branch_id) AS branch_id, count(*) - count(account_type) AS account_type,
                  count(*) - count(balance) AS balance, count(*) - count(daily_limit) AS daily_limit,
                  count(*) - count(status) AS status, count(*) - count(created_at) AS created_at
           FROM bank_account) ON COLUMNS(*) INTO NAME c VALUE n)
UNION ALL
SELECT 'txn_log', 'NOT_NULL', c, n FROM (
  UNPIVOT (SELECT count(*) - count(transaction_id) AS transaction_id, count(*) - count(amount) AS amount,
                  count(*) - count(transaction_type) AS transaction_type,
                  count(*) - count(transaction_status) AS transaction_status,
                  count(*) - count(transaction_timestamp) AS transaction_timestamp,
                  count(*) - count(is_aml_reviewed) AS is_aml_reviewed
           FROM txn_log) ON COLUMNS(*) INTO NAME c VALUE n)
UNION ALL
SELECT 'aml_alert', 'NOT_NULL', c, n FROM (
  UNPIVOT (SELECT count(*) - count(alert_no) AS alert_no, count(*) - count(customer_id) AS customer_id,
                  count(*) - count(alert_type) AS alert_type, count(*) - count(severity) AS severity,
                  count(*) - count(description) AS description, count(*) - count(status) AS status,
                  count(*) - count(alert_timestamp) AS alert_timestamp
           FROM aml_alert) ON COLUMNS(*) INTO NAME c VALUE n)
"""

DOMAIN_CHECKS_SQL = """
SELECT 'staff' AS table_name, 'DOMAIN' AS check_name, 'role' AS column_name,
       count(*) FILTER (WHERE role NOT IN ('BRANCH_MANAGER','TELLER','LOAN_OFFICER','COMPLIANCE_OFFICER','IT_ADMIN','AML_ANALYST')) AS violations FROM staff
UNION ALL SELECT 'bank_account', 'DOMAIN', 'account_type',
       count(*) FILTER (WHERE account_type NOT IN ('SAVINGS','CURRENT','FIXED_DEPOSIT','LOAN')) FROM bank_account
UNION ALL SELECT 'bank_account', 'DOMAIN', 'status',
       count(*) FILTER (WHERE status NOT IN ('ACTIVE','FROZEN','CLOSED','SUSPENDED')) FROM bank_account
UNION ALL SELECT 'txn_log', 'DOMAIN', 'transaction_type',
       count(*) FILTER (WHERE transaction_type NOT IN ('TRANSFER','UPI','NEFT','IMPS','RTGS','DEPOSIT','WITHDRAWAL','BILL_PAYMENT')) FROM txn_log
UNION ALL SELECT 'txn_log', 'DOMAIN', 'transaction_status',
       count(*) FILTER (WHERE transaction_status NOT IN ('COMPLETED','PENDING','FAILED','BLOCKED','UNDER_REVIEW')) FROM txn_log
UNION ALL SELECT 'aml_alert', 'DOMAIN', 'alert_type',
       count(*) FILTER (WHERE alert_type NOT IN ('LARGE_TRANSACTION','STRUCTURING','RAPID_MOVEMENT','VELOCITY_SPIKE','DORMANT_ACTIVATED','ROUND_TRIPPING','BLACKLIST_MATCH')) FROM aml_alert
UNION ALL SELECT 'aml_alert', 'DOMAIN', 'severity',
       count(*) FILTER (WHERE severity NOT IN ('LOW','MEDIUM','HIGH','CRITICAL')) FROM aml_alert
UNION ALL SELECT 'aml_alert', 'DOMAIN', 'status',
       count(*) FILTER (WHERE status NOT IN ('OPEN','UNDER_REVIEW','RESOLVED','FALSE_POSITIVE')) FROM aml_alert
UNION ALL SELECT 'account_holder', 'RANGE', 'risk_score', count(*) FILTER (WHERE risk_score < 0 OR risk_score > 100) FROM account_holder
UNION ALL SELECT 'bank_account', 'RANGE', 'balance', count(*) FILTER (WHERE balance < 0) FROM bank_account
UNION ALL SELECT 'txn_log', 'RANGE', 'amount', count(*) FILTER (WHERE amount <= 0) FROM txn_log
UNION ALL SELECT 'staff', 'RANGE', 'salary', count(*) FILTER (WHERE salary < 0) FROM staff
UNION ALL SELECT 'account_holder', 'FORMAT', 'pan_number',
       count(*) FILTER (WHERE NOT regexp_full_match(pan_number, '[A-Z]{5}[0-9]{4}[A-Z]')) FROM account_holder
UNION ALL SELECT 'bank_account', 'FORMAT', 'account_no',
       count(*) FILTER (WHERE NOT regexp_full_match(CAST(account_no AS VARCHAR), '[0-9]{12}')) FROM bank_account
"""

_UNIQUE = [("branch_office", "branch_id"), ("branch_office", "ifsc_code"), ("staff", "employee_id"),
           ("staff", "email"), ("account_holder", "customer_id"), ("account_holder", "email"),
           ("account_holder", "pan_number"), ("bank_account", "account_no"), ("txn_log", "transaction_id"),
           ("behavior_profile", "customer_id,window_start"), ("watchlist", "entity_type,entity_value")]

UNIQUE_KEY_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'UNIQUE' AS check_name, '{cols}' AS column_name, "
    f"count(*) - count(DISTINCT ({cols})) AS violations FROM {t} WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in cols.split(","))
    for t, cols in _UNIQUE)

_FOREIGN = [("account_holder", "branch_id", "branch_office", "branch_id"),
            ("bank_account", "branch_id", "branch_office", "branch_id"),
            ("staff", "branch_id", "branch_office", "branch_id"),
            ("bank_account", "customer_id", "account_holder", "customer_id"),
            ("aml_alert", "customer_id", "account_holder", "customer_id"),
            ("txn_log", "from_account_no", "bank_account", "account_no"),
            ("txn_log", "to_account_no", "bank_account", "account_no"),
            ("aml_alert", "transaction_id", "txn_log", "transaction_id"),
            ("aml_alert", "assigned_to", "staff", "employee_id")]

FOREIGN_KEY_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'FOREIGN_KEY' AS check_name, '{c}' AS column_name, count(*) AS violations "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM {tt} WHERE {k} IS NOT NULL)"
    for t, c, tt, k in _FOREIGN)

DQ_REPORT_SQL = "\nUNION ALL\n".join(f"SELECT * FROM ({q})" for q in (
    NOT_NULL_CHECKS_SQL, DOMAIN_CHECKS_SQL, UNIQUE_KEY_CHECKS_SQL, FOREIGN_KEY_CHECKS_SQL))
