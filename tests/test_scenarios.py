"""Pipeline scenarios on small exports made up for the tests: failures leave state unchanged."""

import datetime as dt

from pyspark.sql import functions as F

import golden as G
from liftlog.config import new_run_root
from liftlog.operators import control as ctl
from liftlog.plans import pipeline as pl
from liftlog.sources import tables as tb

T0 = dt.datetime(2026, 1, 11, 3, 0)


def _run(spark, landings, recs, marks=()):
    landed, records, control = G.tables(spark, landings, recs, marks)
    wh = tb.Warehouse(spark, new_run_root(spark, "scenario"))
    if marks:
        tb.append(control, wh.control)
    out = pl.refresh(spark, wh, pl.LandingArea(landed, records), clock=lambda: T0).collect()
    return wh, {r.athlete_id: r for r in out}


def test_header_only_export_has_nothing_new(spark):
    wh, out = _run(spark, [G.landing(1, "2026-01-11", T0, 0)], [])
    assert out[G.ATHLETE].outcome == "nothing_new"
    assert out[G.ATHLETE].last_watermark_ts == dt.datetime(1900, 1, 1)


def test_ragged_record_fails_and_loads_nothing(spark):
    recs = G.records(1, G.DUMP_A)
    recs[1] = recs[1][:2] + (13,) + recs[1][3:]
    wh, out = _run(spark, [G.landing(1, "2026-01-11", T0, 4)], recs)
    assert out[G.ATHLETE].outcome == "failed"
    assert tb.read_raw(spark, wh).count() == 0
    assert tb.read_bronze(spark, wh).count() == 0


def test_unparseable_end_time_fails_the_gate(spark):
    dump = list(G.DUMP_A)
    dump[0] = dump[0][:2] + ("31 Dec 2025, 19:05",) + dump[0][3:]
    wh, out = _run(spark, [G.landing(1, "2026-01-11", T0, 4)], G.records(1, dump))
    assert out[G.ATHLETE].outcome == "failed"
    assert tb.read_raw(spark, wh).count() == 0


def test_repeated_key_fails_unique_check_and_keeps_mark(spark):
    dump = list(G.DUMP_A) + [G.DUMP_A[1]]
    wh, out = _run(spark, [G.landing(1, "2026-01-11", T0, 5)], G.records(1, dump))
    assert out[G.ATHLETE].outcome == "failed"
    assert out[G.ATHLETE].last_watermark_ts == dt.datetime(1900, 1, 1)
    assert tb.read_raw(spark, wh).count() == 5
    assert tb.read_bronze(spark, wh).count() == 0
    failures = spark.read.parquet(wh.quality).where(F.col("check_name") == "unique").count()
    assert failures >= 1


def test_other_pipeline_rows_untouched_and_seed_once(spark):
    marks = [("Workouts", G.ATHLETE, dt.datetime(2030, 1, 1), None, 5), ("workouts", G.ATHLETE, dt.datetime(1900, 1, 1), None, 0)]
    wh, out = _run(spark, [G.landing(1, "2026-01-11", T0, 4)], G.records(1, G.DUMP_A), marks)
    assert out[G.ATHLETE].outcome == "loaded"
    control = tb.read_control(spark, wh)
    assert control.where(F.col("pipeline_name") == "Workouts").count() == 1
    assert control.where((F.col("pipeline_name") == "workouts") & (F.col("last_run_ts").isNull())).count() == 1


def test_merge_conflict_keeps_target(spark):
    target = spark.createDataFrame([(1, "k", "old")], "athlete_id bigint, set_pk string, v string")
    source = spark.createDataFrame([(1, "k", "a"), (1, "k", "b"), (2, "j", "c"), (2, "j", "d"), (2, None, "e")], "athlete_id bigint, set_pk string, v string")
    got = sorted((tuple(r) for r in ctl.merge_upsert(target, source).collect()), key=str)
    assert got == sorted([(1, "k", "old"), (2, None, "e"), (2, "j", "c"), (2, "j", "d")], key=str)


def test_merge_does_not_shuffle_the_rows_it_keeps(spark):
    target = spark.createDataFrame([(1, "k", "old"), (1, "l", "kept")], "athlete_id bigint, set_pk string, v string")
    source = spark.createDataFrame([(1, "k", "new")], "athlete_id bigint, set_pk string, v string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to send to every task
    try:
        merged = ctl.merge_upsert(target, source)
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning" not in plan
    assert sorted(r.v for r in merged.collect()) == ["kept", "new"]
