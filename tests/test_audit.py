import pytest

from crease.operators import audit
from tests.oracle import assert_same

CASES = [
    (audit.audit_completeness_job, audit.AUDIT_COMPLETENESS_SQL),
    (audit.audit_orphans_job, audit.AUDIT_ORPHANS_SQL),
    (audit.audit_duplicates_job, audit.AUDIT_DUPLICATES_SQL),
    (audit.audit_quality_job, audit.AUDIT_QUALITY_SQL),
    (audit.audit_null_keys_job, audit.AUDIT_NULL_KEYS_SQL),
    (audit.audit_row_counts_job, audit.AUDIT_ROW_COUNTS_SQL),
    (audit.audit_report_job, audit.AUDIT_REPORT_SQL),
    (audit.check_deliveries_job, audit.CHECK_DELIVERIES_SQL),
    (audit.check_lineups_job, audit.CHECK_LINEUPS_SQL),
    (audit.validate_records_job, audit.VALIDATE_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd_dir, job, sql):
    for d in (sf001, odd_dir):
        assert_same(job(spark, d), sql, d)


def test_exit_code_follows_total(spark, sf001):
    report = audit.audit_report_job(spark, sf001)
    total = report.where("family = 'total'").first()
    assert audit.audit_exit_code(report) == (0 if total["passed"] else 1)


def test_tolerant_mode_passes_within_ten_percent(spark):
    fx = spark.createDataFrame([(2008,)] * 54 + [(2030,)], "season int")
    rows = {r["season"]: r for r in audit.audit_completeness(fx, {2008: 60}, "tolerant").collect()}
    assert rows[2008]["passed"] and rows[2030]["passed"] and rows[2030]["expected"] is None
    strict = {r["season"]: r for r in audit.audit_completeness(fx, {2008: 60, 2009: 5}).collect()}
    assert not strict[2008]["passed"] and not strict[2030]["passed"]
    assert strict[2009]["actual"] == 0 and not strict[2009]["passed"]


def test_player_crosswalk_audit_cases(spark):
    # Made-up ids for the test.
    xw = spark.createDataFrame([("p1", "archive", "a1"), ("p1", "archive", "a1"), ("p2", "archive", "a2"),
                                ("p9", "archive", "a3"), (None, "archive", "a4"), ("p2", "api", "a2")],
                               "player_id string, source string, source_id string")
    players = spark.createDataFrame([("p1", "Ann Lee"), ("p2", "Bo Diaz")], "player_id string, full_name string")
    got = {r.check_name: (r.violations, r.passed) for r in audit.audit_player_crosswalk(xw, players).collect()}
    assert got == {"player_sources_key": (1, False), "player_sources_player": (2, False)}
