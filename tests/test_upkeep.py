"""Deletions, recovery, compaction, folder loads and the newer analytics, on rows made up for the tests."""

import datetime as dt
import shutil
from collections import Counter
from decimal import Decimal

import pytest

import golden as G
from compare import diff, duck, rows_of_duck, rows_of_spark
from liftlog.config import new_run_root
from liftlog.operators import control as ctl
from liftlog.operators import marts
from liftlog.plans import jobs
from liftlog.plans import pipeline as pl
from liftlog.plans.reference_sql import TRAINING_LOAD_SQL
from liftlog.sources import landing as ld
from liftlog.sources import tables as tb

CLOCK = lambda: dt.datetime(2026, 2, 1, 3)


def _area(spark, dumps, n_fields=14):
    """One athlete's exports in weekly order."""
    landings = [G.landing(i, f"2026-01-{4 + 7 * i:02}", dt.datetime(2026, 1, 4 + 7 * i, 3), len(d)) for i, d in enumerate(dumps, 1)]
    records = [r for i, d in enumerate(dumps, 1) for r in G.records(i, d, n_fields if i == len(dumps) else 14)]
    return pl.LandingArea(*G.tables(spark, landings, records)[:2])


def _check_gold(spark, wh):
    bronze = tb.read_bronze(spark, wh)
    sessions = marts.session_volume(bronze)
    for name, want in [("session_volume", sessions), ("weekly_totals", marts.weekly_totals(sessions)), ("personal_records", marts.personal_records(bronze))]:
        assert diff(rows_of_spark(tb.read_gold(spark, wh, name)), rows_of_spark(want)) == "", name


def _write(folder, rows, name="export.csv"):
    folder.mkdir(parents=True, exist_ok=True)
    text = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    (folder / name).write_text("\n".join([G.HEADER, *(",".join(map(text, r)) for r in rows)]) + "\n")


def test_folder_load_keeps_relative_paths_and_reloads_replaced_files(spark, tmp_path):
    root, wh = tmp_path / "a dt=x" / "exports", tb.Warehouse(spark, new_run_root(spark, "exports"))
    _write(root / "athlete=7" / "dt=2026-01-11", G.DUMP_A)
    _write(root / "dt=soon", G.DUMP_A[:1])
    _write(root / "athlete=8" / "dt=2026-01-11", [G.DUMP_A[0] + ("",)])
    _write(root / "manual upload", G.DUMP_A)
    load = lambda: pl.load_export_folder(spark, wh, str(root), pl.now_literal())
    assert [r.file_path for r in load().collect()] == ["athlete=8/dt=2026-01-11/export.csv"]
    load()
    count = lambda: Counter((r.file_path, r.athlete_id, str(r.dt)) for r in tb.read_raw(spark, wh).collect())
    assert count() == {("athlete=7/dt=2026-01-11/export.csv", 7, "2026-01-11"): 4, ("dt=soon/export.csv", None, "None"): 1}
    _write(root / "dt=soon", G.DUMP_A[:3])
    load()
    assert count()["dt=soon/export.csv", None, "None"] == 4


def test_export_landed_by_hand_replaces_only_its_day(spark):
    root = new_run_root(spark, "by-hand")
    schema = "athlete_id bigint, " + ", ".join(f"{c} string" for c in G.HEADER.split(","))
    export = lambda athlete, dump: spark.createDataFrame([(athlete, *r) for r in dump], schema)
    today = spark.sql("SELECT current_date()").first()[0]
    ld.land_export(export(1, G.DUMP_A), root, day=dt.date(2026, 1, 4))
    ld.land_export(export(2, G.DUMP_A + G.DUMP_A[:1]), root)
    for _ in range(2):
        assert ld.land_export(export(1, G.DUMP_B), root) == root
    stored = lambda: Counter((r.athlete_id, r.dt) for r in ld.read_snapshot(spark, root).collect())
    assert stored() == {(1, dt.date(2026, 1, 4)): 4, (1, today): 9, (2, today): 5}
    texts = ld.read_snapshot(spark, root).where("athlete_id = 2").orderBy("record_no").select(*G.HEADER.split(",")).collect()
    assert [tuple(r) for r in texts] == G.DUMP_A + G.DUMP_A[:1]
    ld.land_export(export(1, []), root, spark.createDataFrame([(1,)], "athlete_id bigint"))
    assert stored() == {(1, dt.date(2026, 1, 4)): 4, (2, today): 5}


def test_training_load_matches_reference_sql(spark, sf0001):
    assert diff(rows_of_spark(jobs.training_load_job(spark, sf0001)), rows_of_duck(duck(sf0001), TRAINING_LOAD_SQL)) == ""


def test_standing_counts_heavier_athletes(spark):
    lifts = [(1, "Row", 100), (1, " row ", 120), (2, "Ｒow", 120), (3, "ROW", 90), (4, "row", 130), (4, "Squat", 10), (5, None, 10)]
    records = spark.createDataFrame(lifts, "athlete_id bigint, exercise_title string, pr_weight_lbs int")
    got = {tuple(r) for r in marts.strength_standing(records).collect()}
    assert got == {(4, "row", 130, 1, 4), (1, "row", 120, 2, 4), (2, "row", 120, 2, 4), (3, "row", 90, 4, 4), (4, "squat", 10, 1, 1)}


def test_training_load_counts_calendar_days(spark):
    days = [("2026-01-01", 100), ("2026-01-07", 50), ("2026-01-08", 10), ("2026-01-29", 0), ("2026-03-01", 0)]
    rows = [(1, dt.datetime.fromisoformat(d), v) for d, v in days]
    sessions = spark.createDataFrame(rows, "athlete_id bigint, session_start_time timestamp_ntz, total_volume_lbs int")
    got = [(int(r.volume_7d), int(r.volume_28d), r.load_ratio) for r in marts.training_load(sessions).orderBy("day").collect()]
    assert got == [(100, 100, 4.0), (150, 150, 4.0), (60, 160, 1.5), (0, 60, 0.0), (0, 0, None)]
