import random

import pytest

from ledgerlens.plans import identity
from ledgerlens.plans.identity_sql import CUSTOMER_IDENTITY_GROUPS_SQL

from .oracle import assert_matches_sql

HOLDERS = "customer_id string, pan_number string, email string"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_groups_match_the_statement(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches_sql(identity.run_customer_identity_groups(spark, base), CUSTOMER_IDENTITY_GROUPS_SQL, base)


def test_long_chains_and_a_value_of_thousands(spark):
    # Made-up customers: a chain of 90 linked in turn by PAN and email, 4,000 with one email, and loners.
    names = [f"c{k:03d}" for k in range(90)]
    random.Random(4).shuffle(names)
    chain = [(name, f" pan{k // 2} " if k % 2 else f"PAN{k // 2}", f"mail{(k + 1) // 2}@x") for k, name in enumerate(names)]
    crowd = [(f"m{k:04d}", f"own{k}", "Office@x " if k % 2 else "office@X") for k in range(4000)]
    loners = [("a1", "", " "), ("a2", None, ""), ("a3", "office@x", None)]
    people = spark.createDataFrame(chain + crowd + loners, HOLDERS)
    accounts = spark.createDataFrame([(1, "c005"), (2, "c005"), (3, "c080"), (4, "nobody"), (5, "a1")], "account_no long, customer_id string")
    got = {r.customer_id: tuple(r)[1:] for r in identity.customer_identity_groups(people, accounts).collect()}
    assert {got[c] for c, *_ in chain} == {("c000", 90, 3)}
    assert {got[c] for c, *_ in crowd} == {("m0000", 4000, 0)}
    assert [got[c] for c, *_ in loners] == [("a1", 1, 1), ("a2", 1, 0), ("a3", 1, 0)]
    assert len(got) == 90 + 4000 + 3
