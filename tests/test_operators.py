import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.joins import band_join
from ledgerlens.operators.keys import dense_key


@pytest.mark.parametrize("inclusive", [True, False])
def test_band_join_matches_brute_force(spark, inclusive):
    # made-up events: few keys, times on a coarse grid so band edges are hit exactly
    rnd = random.Random(11)
    left = [(i, rnd.randrange(3), rnd.randrange(0, 200) * 10) for i in range(300)]
    right = [(i, rnd.randrange(3), rnd.randrange(0, 200) * 10) for i in range(300)]
    ldf = spark.createDataFrame(left, "id long, k long, ts long")
    rdf = spark.createDataFrame(right, "id long, k long, ts long")
    lo, hi = 30, 120
    got = {(r[0], r[1]) for r in band_join(ldf, rdf, [("k", "k")], "ts", "ts", lo, hi, lower_inclusive=inclusive)
           .select(F.col("l.id"), F.col("r.id")).collect()}
    want = {(a, b) for a, ka, ta in left for b, kb, tb in right
            if ka == kb and (lo <= tb - ta if inclusive else lo < tb - ta) and tb - ta <= hi}
    assert got == want


def test_dense_key_numbers_rows_in_order(spark):
    rnd = random.Random(3)
    values = rnd.sample(range(100_000), 2000)
    df = spark.createDataFrame([(v, str(v)) for v in values], "v long, s string").repartition(7)
    keyed = dense_key(df, [F.col("v").desc()], "k").collect()
    by_value = {r.v: r.k for r in keyed}
    assert sorted(by_value.values()) == list(range(1, 2001))
    assert [by_value[v] for v in sorted(values, reverse=True)] == list(range(1, 2001))
