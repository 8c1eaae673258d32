import pytest

from crease.operators import bowling as bowl
from tests.oracle import assert_same

CASES = [
    (bowl.bowling_career_job, bowl.BOWLING_CAREER_SQL),
    (bowl.bowling_season_job, bowl.BOWLING_SEASON_SQL),
    (bowl.bowler_vs_batter_job, bowl.BOWLER_VS_BATTER_SQL),
    (bowl.bowling_by_phase_job, bowl.BOWLING_BY_PHASE_SQL),
    (bowl.death_specialists_job, bowl.DEATH_SPECIALISTS_SQL),
    (bowl.bowling_leaders_job, bowl.BOWLING_LEADERS_SQL),
    (bowl.player_skill_scores_job, bowl.PLAYER_SKILL_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd_dir, job, sql):
    for d in (sf001, odd_dir):
        assert_same(job(spark, d), sql, d)
