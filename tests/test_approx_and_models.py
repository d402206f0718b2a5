"""Error bounds of the sketches against exact answers, and behaviour of the learned summaries."""

import datetime as dt

from pyspark.sql import functions as F

from liftlog.functions.columns import week_start
from liftlog.operators import approx
from liftlog.plans import jobs


def test_active_athletes_within_bound(spark, sf001):
    bronze = jobs.full_bronze(jobs.landing_area(spark, sf001))
    exact = (
        bronze.where(F.col("start_time").isNotNull())
        .groupBy(week_start("start_time").alias("week_start"))
        .agg(F.countDistinct("athlete_id").alias("exact"))
    )
    both = approx.approx_weekly_active_athletes(bronze).join(exact, "week_start").collect()
    good = sum(abs(r.active_athletes - r.exact) <= 0.05 * r.exact for r in both)
    assert good >= 0.95 * len(both) and all(r.active_athletes >= 1 for r in both)


def test_top_exercises_counts_are_exact(spark, sf001):
    bronze = jobs.full_bronze(jobs.landing_area(spark, sf001))
    exact = {r.exercise_title: r["count"] for r in bronze.groupBy("exercise_title").count().collect()}
    got = approx.approx_top_exercises(bronze).collect()
    assert len(got) == 20 and all(exact[r.exercise_title] == r.est_sets for r in got)


def test_quantiles_have_right_rank(spark, sf001):
    sessions = jobs._sessions(jobs.landing_area(spark, sf001))
    q = approx.approx_session_volume_quantiles(sessions).orderBy("week_start").limit(5).collect()
    for r in q:
        vals = sorted(
            x[0]
            for x in sessions.where(
                F.col("total_volume_lbs").isNotNull() & (week_start("session_start_time") == F.lit(r.week_start))
            )
            .select(F.col("total_volume_lbs").cast("double"))
            .collect()
        )
        assert len(vals) == r.n_sessions
        rank = sum(v <= r.p50 for v in vals)
        assert abs(rank - 0.5 * len(vals)) <= 0.01 * len(vals) + 1
