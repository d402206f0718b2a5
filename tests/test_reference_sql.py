"""Each job against its reference SQL, as multisets, on the smallest scale and the odd tables."""

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from liftlog.plans import jobs
from liftlog.plans.reference_sql import REFERENCE_SQL

JOBS = {
    "list_landed_files": jobs.list_landed_files_job,
    "reject_ragged_files": jobs.reject_ragged_files_job,
    "header_mismatch_files": jobs.header_mismatch_files_job,
    "landing_inventory": jobs.landing_inventory_job,
    "typed_sets": jobs.typed_sets_job,
    "dedupe_snapshots": jobs.dedupe_snapshots_job,
    "session_volume": jobs.session_volume_job,
    "weekly_totals": jobs.weekly_totals_job,
    "personal_records": jobs.personal_records_job,
    "check_unique": jobs.check_unique_job,
    "check_not_null": jobs.check_not_null_job,
    "quality_report": jobs.quality_report_job,
    "current_marks": jobs.current_marks_job,
    "seed_control": jobs.seed_control_job,
    "new_data_gate": jobs.new_data_gate_job,
    "rows_past_mark": jobs.rows_past_mark_job,
    "pr_history": jobs.pr_history_job,
    "monthly_exercise_volume": jobs.monthly_exercise_volume_job,
    "set_type_mix": jobs.set_type_mix_job,
    "effort_by_exercise": jobs.effort_by_exercise_job,
    "cardio_pace": jobs.cardio_pace_job,
    "superset_summary": jobs.superset_summary_job,
    "workout_duration_stats": jobs.workout_duration_stats_job,
    "monthly_volume_leaders": jobs.monthly_volume_leaders_job,
    "session_gaps": jobs.session_gaps_job,
    "training_streaks": jobs.training_streaks_job,
    "session_title_conflicts": jobs.session_title_conflicts_job,
    "key_collision_report": jobs.key_collision_report_job,
    "merge_upsert": jobs.merge_upsert_job,
    "full_refresh_rebuild": jobs.full_refresh_rebuild_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf0001, name):
    got = rows_of_spark(JOBS[name](spark, sf0001))
    want = rows_of_duck(duck(sf0001), REFERENCE_SQL[name])
    assert diff(got, want) == ""


@pytest.mark.parametrize("name", ["typed_sets", "dedupe_snapshots", "session_volume", "personal_records", "quality_report", "new_data_gate", "seed_control", "current_marks", "session_title_conflicts"])
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    got = rows_of_spark(JOBS[name](spark, odd))
    want = rows_of_duck(duck(odd), REFERENCE_SQL[name])
    assert diff(got, want) == ""


def test_weekly_totals_order(spark, sf0001):
    rows = jobs.weekly_totals_ordered_job(spark, sf0001).collect()
    keys = [(r.athlete_id, r.week_start is None, r.week_start) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2] or 0))
    assert len(rows) == jobs.weekly_totals_job(spark, sf0001).count()


def test_weekly_sets_add_up_to_bronze_rows(spark, sf0001):
    from pyspark.sql import functions as F

    weekly = jobs.weekly_totals_job(spark, sf0001).groupBy("athlete_id").agg(F.sum("total_sets").alias("n"))
    bronze = jobs.dedupe_snapshots_job(spark, sf0001).groupBy("athlete_id").count()
    assert sorted(weekly.collect()) == sorted(tuple(r) for r in bronze.collect())
