import pytest

from crease.operators import teams
from tests.oracle import assert_same

CASES = [
    (teams.team_season_job, teams.TEAM_SEASON_SQL),
    (teams.team_standings_job, teams.TEAM_STANDINGS_SQL),
    (teams.toss_impact_job, teams.TOSS_IMPACT_SQL),
    (teams.head_to_head_job, teams.HEAD_TO_HEAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd_dir, job, sql):
    for d in (sf001, odd_dir):
        assert_same(job(spark, d), sql, d)
