import datetime as dt
import json
from decimal import Decimal
from itertools import product

import pytest

from ledgerlens.functions.documents import top_level_fields
from ledgerlens.plans import account_history
from ledgerlens.plans.account_history_sql import INACTIVE_ACCOUNT_OUTFLOWS_SQL

from .oracle import assert_matches_sql

AUDIT = "log_id long, table_name string, operation string, record_id string, old_values string, new_values string, logged_at timestamp"
T0 = dt.datetime(2025, 1, 1, 12)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_outflows_match_the_statement(spark, request, which):
    base = request.getfixturevalue(which)
    n = assert_matches_sql(account_history.run_inactive_account_outflows(spark, base), INACTIVE_ACCOUNT_OUTFLOWS_SQL, base)
    assert n > 0


def _status_at(log, t, stored):
    earlier = [(at, i, new) for i, at, _, new in log if at <= t and new]
    later = [(at, i, old) for i, at, old, _ in log if at > t and old]
    at, i, status = max(earlier) if earlier else min(later) if later else (None, None, stored)
    return status, i


def test_status_before_at_and_after_changes(spark):
    # Made-up logs: every way for three changes to name an old status, a new one, both or none, two at one instant.
    hour = dt.timedelta(hours=1)
    kinds = [(None, None), ("FROZEN", None), (None, "CLOSED"), ("ACTIVE", "SUSPENDED")]
    logs, audit, txns, accounts = {}, [], [], []
    for number, three in enumerate(product(kinds, repeat=3), 1000):
        logs[number] = [(10 * number + k, T0 + at * hour, *kind) for k, (at, kind) in enumerate(zip((1, 1, 3), three, strict=True))]
        for i, at, old, new in logs[number]:
            document = lambda status: json.dumps({"x": 1.0, "status": status}) if status else '{"status": "FROZ'
            audit.append((i, "Account", "DELETE" if new == "CLOSED" else "UPDATE", str(number), document(old), document(new), at))
        accounts.append((number, "ACTIVE" if number % 2 else "FROZEN"))
        txns += [(100 * number + h, number, Decimal(1), "COMPLETED", T0 + h * hour) for h in range(5)]
    got = account_history.inactive_account_outflows(
        spark.createDataFrame(txns, "transaction_id long, from_account_no long, amount decimal(15,2), transaction_status string, transaction_timestamp timestamp"),
        spark.createDataFrame(accounts, "account_no long, status string"), spark.createDataFrame(audit, AUDIT)).collect()
    want = {t: _status_at(logs[a], at, dict(accounts)[a]) for t, a, _, _, at in txns}
    assert {r.transaction_id: (r.account_status, r.log_id) for r in got} == {t: s for t, s in want.items() if s[0] != "ACTIVE"}


def test_fields_keep_their_spelling():
    assert top_level_fields(' {"a": 1.50, "b":1e3 ,"c":"x\\u00e9\\"", "d": null, "e": {"f": [1.0, "}"]}, "g":true} ') == {
        "a": "1.50", "b": "1e3", "c": 'xé"', "d": None, "e": '{"f": [1.0, "}"]}', "g": "true"}
    assert top_level_fields("{}") == {} and top_level_fields('{"a":"\\ud800"}') == {"a": "?"}
    for text in ('{"a":1} z', '{"a":1', "[1]", "1", "", None, '{"a":NaN}', "{'a':1}", '{"a":1}{"b":2}', "[" * 100_000):
        assert top_level_fields(text) is None
