import pytest

from crease.operators import star, venues
from tests.oracle import assert_same

CASES = [
    (venues.venue_profile_job, venues.VENUE_PROFILE_SQL),
    (venues.venue_trend_job, venues.VENUE_TREND_SQL),
    (venues.venue_by_phase_job, venues.VENUE_BY_PHASE_SQL),
    (star.fact_deliveries_job, star.FACT_DELIVERIES_SQL),
    (star.dimensions_job, star.DIMENSIONS_SQL),
    (star.dim_seasons_job, star.DIM_SEASONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd_dir, job, sql):
    for d in (sf001, odd_dir):
        assert_same(job(spark, d), sql, d)
