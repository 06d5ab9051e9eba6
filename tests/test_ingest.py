import pytest

from ledgerlens.plans import ingest, ingest_sql

from .oracle import assert_matches_sql, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_is_clean_and_idempotent(spark, request, which, tmp_path):
    base = request.getfixturevalue(which)
    out = str(tmp_path / "ingest")
    first = ingest.run_ingest_transaction_feed(spark, base, out_dir=out)
    n = assert_matches_sql(first, ingest_sql.INGEST_TRANSACTION_FEED_SQL, base)
    again = ingest.run_ingest_transaction_feed(spark, base, out_dir=out)
    assert again.count() == n
    quarantined = spark.read.parquet(out + "/quarantine").count()
    raw = duck(base).execute("SELECT count(*) FROM txn_log").fetchone()[0]
    distinct_good = n
    assert quarantined + distinct_good <= raw
    assert quarantined > 0
