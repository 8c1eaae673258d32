"""Physical plans of the statistics: equi-joins only, no Python, pre-aggregation before shuffles."""

import pytest

from crease.operators import batting, teams, venues


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ball_rollups_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = _plan(batting.batting_career_job(spark, sf001))
    assert "partial_sum" in plan and "partial_count" in plan


def test_recent_form_limits_each_task(spark, sf001):
    assert "WindowGroupLimit" in _plan(batting.batting_form_job(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    df = batting.batting_career_job(spark, sf001)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    reads = [line for line in text.splitlines() if "ReadSchema" in line and "batsman_id" in line]
    assert reads and all("fielder_id" not in r and "non_striker_id" not in r for r in reads)
    assert "IsNotNull(batsman_id)" in text


def test_blocked_linking_tests_grams_per_pair(spark, sf001):
    from crease.operators import fuzzy
    plan = _plan(fuzzy.fuzzy_match_names_blocked_job(spark, sf001))
    assert "arrays_overlap" in plan


def _shuffles(plan):
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_appended_balls_are_compared_by_their_keys_alone(spark, sf001):
    from crease.operators import identity as ident
    from crease.sources.tables import Tables
    balls, staged = Tables(spark, sf001).deliveries, []
    out = ident.append_deliveries(balls, balls, stage=lambda df, name: staged.append(df) or df.localCheckpoint())
    assert staged[0].columns == ident.BALL_KEY and "batsman_id" not in _plan(staged[0])
    assert "SortAggregate" not in _plan(out["inserted"]) and out["inserted"].count() == 0


def test_appended_balls_are_shuffled_once(spark, sf001):
    from crease.operators import identity as ident
    from crease.sources.tables import Tables
    balls, limit = Tables(spark, sf001).deliveries, spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more new keys than a task can hold
    try:
        out = ident.append_deliveries(balls, balls, stage=lambda df, name: df.localCheckpoint())
        assert len(_shuffles(_plan(out["inserted"]))) == 2  # balls and keys
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_repaired_balls_are_shuffled_once(spark, sf001):
    from crease.operators import repair
    from crease.sources.tables import Tables
    t = Tables(spark, sf001)
    plan = _plan(repair.repair_deliveries(t.deliveries, t.fixtures))
    assert len(_shuffles(plan)) == 1 and "SortAggregate" not in plan


def test_balls_of_partnerships_are_shuffled_by_innings(spark, sf001):
    from crease.operators import partnerships
    shuffles = _shuffles(_plan(partnerships.partnerships_job(spark, sf001)))
    assert shuffles and all("ball_number" not in line for line in shuffles)
