"""DuckDB statement, used by the tests as an independent check, for the grouping of customer records."""

CUSTOMER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE held AS (
  SELECT customer_id, 'pan:' || lower(trim(pan_number)) AS v FROM account_holder WHERE trim(pan_number) <> ''
  UNION SELECT customer_id, 'email:' || lower(trim(email)) FROM account_holder WHERE trim(email) <> ''),
link AS (SELECT a.customer_id AS a, b.customer_id AS b FROM held a JOIN held b USING (v) WHERE a.customer_id <> b.customer_id),
reach AS (SELECT a, b FROM link UNION SELECT r.a, l.b FROM reach r JOIN link l ON l.a = r.b),
grp AS (SELECT c.customer_id, least(c.customer_id, coalesce(min(r.b), c.customer_id)) AS group_id
        FROM (SELECT DISTINCT customer_id FROM account_holder) c LEFT JOIN reach r ON r.a = c.customer_id GROUP BY c.customer_id),
owned AS (SELECT g.group_id, count(a.account_no) AS n FROM grp g LEFT JOIN bank_account a USING (customer_id) GROUP BY g.group_id)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, n AS group_accounts
FROM grp JOIN owned USING (group_id)
"""
