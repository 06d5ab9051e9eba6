import pytest

from ledgerlens.plans import quality, quality_sql

from .oracle import assert_matches_sql

CASES = [
    (quality.run_dq_not_null, quality_sql.NOT_NULL_CHECKS_SQL),
    (quality.run_dq_domain, quality_sql.DOMAIN_CHECKS_SQL),
    (quality.run_dq_unique_keys, quality_sql.UNIQUE_KEY_CHECKS_SQL),
    (quality.run_dq_foreign_keys, quality_sql.FOREIGN_KEY_CHECKS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_sql_statement(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert assert_matches_sql(job(spark, base), sql, base) > 0


def test_report_is_written(spark, sf001, tmp_path):
    report = quality.run_dq_report(spark, sf001, table=str(tmp_path / "dq"))
    assert_matches_sql(report, quality_sql.DQ_REPORT_SQL, sf001)
