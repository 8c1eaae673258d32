import pytest

from crease.operators import batting as bat
from tests.oracle import assert_same

CASES = [
    (bat.batting_career_job, bat.BATTING_CAREER_SQL),
    (bat.batting_season_job, bat.BATTING_SEASON_SQL),
    (bat.batter_vs_bowler_job, bat.BATTER_VS_BOWLER_SQL),
    (bat.batting_by_phase_job, bat.BATTING_BY_PHASE_SQL),
    (bat.batting_by_venue_job, bat.BATTING_BY_VENUE_SQL),
    (bat.batting_form_job, bat.BATTING_FORM_SQL),
    (bat.batting_leaders_job, bat.BATTING_LEADERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd_dir, job, sql):
    for d in (sf001, odd_dir):
        assert_same(job(spark, d), sql, d)
