"""Builds on existing tables, empty re-landings and replayed batches (exports made up for the tests)."""

import datetime as dt
import glob

from pyspark.sql import functions as F

import golden as G
from liftlog.config import new_run_root
from liftlog.operators import control as ctl
from liftlog.plans import pipeline as pl
from liftlog.schemas import BRONZE_SCHEMA
from liftlog.sources import landing as ld
from liftlog.sources import tables as tb


def _area(spark):
    landings = [G.landing(1, "2026-01-11", dt.datetime(2026, 1, 11, 3), 4), G.landing(2, "2026-01-18", dt.datetime(2026, 1, 18, 3), 9)]
    landed, records, _ = G.tables(spark, landings, G.records(1, G.DUMP_A) + G.records(2, G.DUMP_B))
    return pl.LandingArea(landed, records)


def _layer_files(wh):
    root = wh.root.removeprefix("file:")
    return {f for layer in ("raw", "bronze", "gold") for f in glob.glob(f"{root}/{layer}/**/*.parquet", recursive=True)}


def test_manual_build_merges_into_existing_bronze_and_a_run_without_news_writes_nothing(spark):
    area = _area(spark)
    wh = tb.Warehouse(spark, new_run_root(spark, "manual"))
    first = area.valid.where("landing_id = 1")
    pl.refresh(spark, wh, area, first, clock=lambda: dt.datetime(2026, 1, 11, 3))
    before = _layer_files(wh)
    again = pl.refresh(spark, wh, area, first, clock=lambda: dt.datetime(2026, 1, 12, 3)).collect()
    assert [r.outcome for r in again] == ["nothing_new"]
    assert before and _layer_files(wh) == before

    pl.load_raw(spark, wh, area, area.valid, pl.now_literal())
    marks = sorted(map(str, ctl.current_marks(tb.read_control(spark, wh)).collect()))
    report = pl.build_bronze(spark, wh)
    assert tb.read_bronze(spark, wh).count() == 8
    assert report.count() == 0
    assert sorted(map(str, ctl.current_marks(tb.read_control(spark, wh)).collect())) == marks


def test_gate_sends_marks_to_the_records_and_not_the_records_to_the_marks(spark, tmp_path):
    area = _area(spark)
    records = tb.stage(area.records, str(tmp_path / "records"))
    control = tb.stage(G.tables(spark, [], [])[2], str(tmp_path / "control"))
    newest = ctl.newest_landings(tb.stage(area.valid, str(tmp_path / "valid")))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # sizes decide nothing here
    try:
        gate = ctl.new_data_gate(newest, records, control)
        plan = gate._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Inner, BuildRight" in plan
    assert [(r.landing_id, r.failed, r.new_row_count) for r in gate.collect()] == [(2, False, 9)]


class _Publication:
    """Keeps the rows it is given instead of staging them."""

    def __init__(self, wh):
        self.wh, self.run_id = wh, wh.new_run_id()

    def replace_partitions(self, name, rows, parts):
        self.rows = rows


def test_publishing_a_merge_sends_the_failed_athletes_to_its_rows(spark):
    kinds = [(1, "a", "kept"), (1, "b", "removed"), (1, "c", "added"), (2, "d", "removed"), (2, "e", "added")]
    values = spark.createDataFrame(kinds, "athlete_id bigint, set_pk string, kind string")
    empty = spark.createDataFrame([], BRONZE_SCHEMA).drop("athlete_id", "set_pk")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in empty.schema]
    merge = values.select("*", *others, F.lit(None).cast("date").alias(tb.BRONZE_PARTITION), F.lit(False).alias("clash"))
    publication = _Publication(tb.Warehouse(spark, new_run_root(spark, "merge")))
    merge = tb.stage(merge, publication.wh.staging("test", "merge"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for merges too large to send to every task
    try:
        changes = pl.publish_merge(publication, merge, merge.where("athlete_id = 2"))
        plan = publication.rows._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert sorted(r.set_pk for r in publication.rows.collect()) == ["a", "c", "d"]
    assert sorted(r.set_pk for r in changes.collect()) == ["b", "c"]


def test_landing_an_empty_export_again_clears_only_its_date(spark):
    area = _area(spark)
    root = new_run_root(spark, "snapshots")
    exports = ld.export_rows(area.valid, area.records)
    ld.land_snapshot(exports, root, area.valid)
    assert ld.read_snapshot(spark, root).count() == 13
    landed, _, _ = G.tables(spark, [G.landing(3, "2026-01-18", dt.datetime(2026, 1, 19, 3), 0)], [])
    ld.land_snapshot(exports.where("false"), root, landed)
    rows = ld.read_snapshot(spark, root).collect()
    assert len(rows) == 4 and {str(r.dt) for r in rows} == {"2026-01-11"}


def test_export_cadence_counts_missed_weeks(spark):
    days = [(1, "2026-01-04"), (1, "2026-01-04"), (1, "2026-01-11"), (1, "2026-02-01"), (2, "2026-01-11")]
    valid = spark.createDataFrame([(a, dt.date.fromisoformat(d)) for a, d in days], "athlete_id bigint, dt date")
    got = {(r.athlete_id, str(r.dt)): (r.days_to_next, r.weeks_missed) for r in ld.export_cadence(valid).collect()}
    assert got == {(1, "2026-01-04"): (7, 0), (1, "2026-01-11"): (21, 2), (1, "2026-02-01"): (None, 0), (2, "2026-01-11"): (None, 3)}
