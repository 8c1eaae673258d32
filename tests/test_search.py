import pytest

from crease.operators import search
from tests.oracle import assert_same

CASES = [
    (search.player_directory_job, search.PLAYER_DIRECTORY_SQL),
    (search.entity_search_job, search.ENTITY_SEARCH_SQL),
    (search.summary_report_job, search.SUMMARY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd_dir, job, sql):
    for d in (sf001, odd_dir):
        assert_same(job(spark, d), sql, d)


def test_directory_filters_literal_wildcards(spark, sf001):
    players = spark.read.parquet(f"{sf001}/players.parquet")
    assert search.player_directory(players, q="%").count() == 0
