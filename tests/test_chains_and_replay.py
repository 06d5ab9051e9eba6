import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pandas as pd

from ledgerlens.plans import patterns

from .oracle import duck


def _brute_chains(rows):
    edges = [r for r in rows if r["transaction_status"] == "COMPLETED" and r["from_account_no"] is not None
             and r["to_account_no"] is not None and r["from_account_no"] != r["to_account_no"]]
    by_src = defaultdict(list)
    for e in edges:
        by_src[e["from_account_no"]].append(e)

    def nxt(e):
        for f in by_src[e["to_account_no"]]:
            d = f["transaction_timestamp"] - e["transaction_timestamp"]
            if dt.timedelta(0) < d <= dt.timedelta(hours=2) and f["amount"] >= Decimal("0.8") * e["amount"]:
                yield f

    chains = set()

    def grow(path, accts):
        if len(path) >= 3:
            chains.add(tuple(x["transaction_id"] for x in path))
        if len(path) == 5:
            return
        for f in nxt(path[-1]):
            if f["to_account_no"] not in accts:
                grow(path + [f], accts | {f["to_account_no"]})

    for e in edges:
        grow([e], {e["from_account_no"], e["to_account_no"]})
    longer = {c for c in chains}
    maximal = set()
    for c in chains:
        if len(c) == 5:
            maximal.add(c)
            continue
        if any(o[:len(c)] == c or o[1:] == c for o in longer if len(o) == len(c) + 1):
            continue
        maximal.add(c)
    return maximal


def test_fund_chains_match_brute_force(spark, sf001):
    df = duck(sf001).execute("SELECT DISTINCT * FROM txn_log").df()
    rows = []
    for r in df.itertuples(index=False):
        rows.append({"transaction_id": int(r.transaction_id),
                     "from_account_no": None if pd.isna(r.from_account_no) else int(r.from_account_no),
                     "to_account_no": None if pd.isna(r.to_account_no) else int(r.to_account_no),
                     "amount": Decimal(str(r.amount)), "transaction_status": r.transaction_status,
                     "transaction_timestamp": r.transaction_timestamp.to_pydatetime()})
    want = _brute_chains(rows)
    got = {tuple(r.chain) for r in patterns.run_multi_hop_fund_trace(spark, sf001).collect()}
    assert got == want


def test_fund_chains_on_made_up_hops(spark, tmp_path):
    # made-up transfers: a 4-hop chain 1->2->3->4->5, a branch 3->6, a return to an earlier account,
    # a hop that is too late and one that keeps too little of the money
    t0 = dt.datetime(2025, 1, 1, 9)
    m = dt.timedelta(minutes=1)
    rows = [
        (1, 1, 2, "1000", t0), (2, 2, 3, "900", t0 + 10 * m), (3, 3, 4, "800", t0 + 20 * m),
        (4, 4, 5, "700", t0 + 30 * m), (5, 3, 6, "850", t0 + 25 * m), (6, 4, 2, "650", t0 + 40 * m),
        (7, 5, 7, "600", t0 + 200 * m), (8, 6, 8, "100", t0 + 30 * m),
    ]
    df = spark.createDataFrame(
        [(i, a, b, Decimal(x), "COMPLETED", ts) for i, a, b, x, ts in rows],
        "transaction_id long, from_account_no long, to_account_no long, amount decimal(15,2), "
        "transaction_status string, transaction_timestamp timestamp")
    got = {tuple(r.chain) for r in patterns.fund_chains(df).collect()}
    assert got == _brute_chains([r.asDict() for r in df.collect()])
    assert (1, 2, 3, 4) in got and (1, 2, 5) in got
    assert (1, 2, 3) not in got
    import duckdb

    from ledgerlens.plans import patterns_sql
    folder = tmp_path / "feed"
    df.write.parquet(str(folder / "txn_log.parquet"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW txn_log AS SELECT * FROM read_parquet('{folder}/txn_log.parquet/*.parquet')")
    sql_chains = {tuple(int(x) for x in c) for c in con.execute(patterns_sql.MULTI_HOP_FUND_TRACE_SQL).df()["chain"]}
    assert sql_chains == got


def _replay_in_order(txns, accounts):
    """One pass over all transactions by time and id; accounts are {number: [balance, limit, status]}."""
    balance, spent, want = {a: b for a, (b, _, _) in accounts.items()}, defaultdict(Decimal), {}
    for t, sender, payee, amount, status, at in sorted(txns, key=lambda r: (r[5], r[0])):
        if status in ("BLOCKED", "FAILED"):
            continue
        paid = True
        if sender in accounts:
            _, limit, state = accounts[sender]
            before, day = balance[sender], (sender, at.date())
            reason = ("ACCOUNT_NOT_ACTIVE" if state != "ACTIVE" else "INSUFFICIENT_BALANCE" if before < amount
                      else "DAILY_LIMIT" if spent[day] + amount > limit else None)
            if reason is None:
                spent[day] += amount
                balance[sender] -= amount if status == "COMPLETED" else 0
            paid = reason is None
            want[t] = (reason, before, balance[sender])
        if paid and payee in accounts and status == "COMPLETED":
            balance[payee] += amount
    return want


def _replayed(df):
    got = df.collect()
    assert all((r.reason is None) == (r.decision == "ACCEPTED") for r in got)
    return {r.transaction_id: (r.reason, r.balance_before, r.balance_after) for r in got}


def test_fund_chains_match_sql_statement(spark, sf001):
    from ledgerlens.plans import patterns_sql
    got = {tuple(r.chain) for r in patterns.run_multi_hop_fund_trace(spark, sf001).collect()}
    want = {tuple(int(x) for x in c) for c in duck(sf001).execute(patterns_sql.MULTI_HOP_FUND_TRACE_SQL).df()["chain"]}
    assert got == want
