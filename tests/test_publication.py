"""Merging into stored layers: gold follows, untouched files stay, and a stopped publication is completed.

The sets are made up for the tests.
"""

import datetime as dt
import os
import glob
import shutil

import pytest
from pyspark.sql import functions as F

import golden as G
from compare import diff, rows_of_spark
from liftlog.config import new_run_root
from liftlog.operators import control as ctl
from liftlog.operators import marts, quality, sets
from liftlog.plans import jobs
from liftlog.plans import pipeline as pl
from liftlog.schemas import BRONZE_SCHEMA
from liftlog.sources import tables as tb


def _set(athlete, key, start, minutes=60, exercise="Row", weight=100, reps=5, title="Pull"):
    start = start and dt.datetime.fromisoformat(start)
    end = start and start + dt.timedelta(minutes=minutes)
    return (athlete, key, title, start, end, None, exercise, None, None, 0, "normal", weight, reps, None, None, None)


def _bronze(spark, rows):
    return spark.createDataFrame([tuple(r) for r in rows], spark.createDataFrame([], BRONZE_SCHEMA).selectExpr(*[
        f"CAST({f.name} AS {'int' if f.dataType.simpleString().startswith('decimal') else f.dataType.simpleString()}) AS {f.name}" for f in BRONZE_SCHEMA
    ]).schema).select(*[F.col(f.name).cast(f.dataType) for f in BRONZE_SCHEMA])


def _gold_from(bronze):
    sessions = marts.session_volume(bronze)
    return {"session_volume": sessions, "weekly_totals": marts.weekly_totals(sessions), "personal_records": marts.personal_records(bronze)}


def _check_gold(spark, wh):
    for name, want in _gold_from(tb.read_bronze(spark, wh)).items():
        assert diff(rows_of_spark(tb.read_gold(spark, wh, name)), rows_of_spark(want)) == "", name


def _files(wh, layer):
    return set(glob.glob(f"{wh.root.removeprefix('file:')}/{layer}/**/*.parquet", recursive=True))


OLD = [
    _set(1, "a", "2025-01-30 10:00", weight=300),
    _set(1, "b", "2025-02-01 10:00", weight=200),
    _set(1, "c", "2025-03-10 10:00", weight=200, reps=9),
    _set(1, "d", "2025-05-10 10:00", exercise="Squat"),
    _set(1, "e", None),
    _set(20_001, "a", "2025-01-30 10:00", weight=50),
    _set(20_001, "b", "2025-03-30 10:00", weight=70, exercise=None),
]


def test_keys_take_half_their_length_when_stored_and_counted(spark):
    wh = tb.Warehouse(spark, new_run_root(spark, "keys"))
    keys = [f"{i % 999:032x}" for i in range(1000)] + ["Bench", "Bench", "", "", "AB", "ab", "abc", None, None]
    pl.store_bronze(spark, wh, _bronze(spark, [_set(1, key, "2025-01-30 10:00") for key in keys]))
    files = _files(wh, "bronze")
    assert files and all(f.endswith(".zstd.parquet") for f in files)
    repeated = quality.check_unique(tb.read_bronze(spark, wh), "set_pk")
    assert sorted(map(tuple, repeated.collect())) == [(1, "", 2), (1, "0" * 32, 2), (1, "Bench", 2)]
    sent = [line for line in repeated._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert sent and all("packed" in line for line in sent)


def test_a_merge_sends_only_the_replaced_keys_to_every_task(spark, monkeypatch):
    wh = tb.Warehouse(spark, new_run_root(spark, "merge"))
    pl.store_bronze(spark, wh, _bronze(spark, OLD))
    news = _bronze(spark, [_set(1, "a", "2025-01-30 10:00", weight=150), _set(1, "n", "2025-01-31 10:00"), _set(2, "b", "2025-02-01 10:00")])
    plans = []

    def recording(keys, path):
        plans.append(keys._jdf.queryExecution().executedPlan().toString())
        return sets.few_sets(keys, path)

    monkeypatch.setattr(pl, "few_sets", recording, raising=False)
    merge = pl.stage_merge(spark, wh, "run", tb.stage(news, wh.staging("run", "news")))
    assert [r.asDict() for r in tb.read_or_empty(spark, wh.staging("run", "replaced"), "athlete_id long, set_pk string, n long").collect()] == [{"athlete_id": 1, "set_pk": "a", "n": 1}]
    assert "SortMergeJoin [athlete_id" in plans[0]
    assert sorted((r.athlete_id, r.set_pk, r.kind) for r in merge.where("kind <> 'kept'").collect()) == [(1, "a", "added"), (1, "a", "removed"), (1, "n", "added"), (2, "b", "added")]


def test_gold_follows_a_merge_and_untouched_files_stay(spark):
    wh = tb.Warehouse(spark, new_run_root(spark, "merge"), athlete_groups=8)
    pl.store_bronze(spark, wh, _bronze(spark, OLD))
    pl.build_gold(spark, wh)
    _check_gold(spark, wh)
    before = _files(wh, "gold")
    news = [
        _set(1, "a", "2025-01-30 10:00", minutes=90, weight=150, title="Edited"),  # the record goes to an older, lighter set
        _set(1, "n", "2025-01-31 10:00", weight=10),  # in the week that spans two months
        _set(1, "e", None, exercise="Bench"),
        _set(1, None, "2025-01-31 10:00", weight=None),
    ]
    pl.merge_into_layers(spark, wh, _bronze(spark, news))
    _check_gold(spark, wh)
    best = tb.read_gold(spark, wh, "personal_records").where("athlete_id = 1 AND exercise_title = 'Row'").first()
    assert (best.pr_weight_lbs, best.achieved_at) == (200, dt.datetime(2025, 2, 1, 11))
    kept = {f for f in before if f in _files(wh, "gold")}
    touched = {("session_volume", "2025-01-01"), ("weekly_totals", "2025-01-01"), ("personal_records", None)}
    touched |= {(table, "__HIVE_DEFAULT_PARTITION__") for table in ("session_volume", "weekly_totals")}
    part = lambda f: (f.split("/gold/")[1].split("/")[0], f.split("start_month=")[1].split("/")[0] if "start_month=" in f else None)
    groups = {r.athlete_id: r.athlete_group for r in tb.read_stored(spark, wh, "personal_records").collect()}
    assert groups[1] != groups[20_001]
    assert kept == {f for f in before if f"athlete_group={groups[20_001]}/" in f or part(f) not in touched} != set()


def test_two_rows_for_one_key_leave_the_athlete_unchanged(spark):
    wh = tb.Warehouse(spark, new_run_root(spark, "clash"))
    pl.store_bronze(spark, wh, _bronze(spark, OLD))
    pl.build_gold(spark, wh)
    twice = [_set(1, "a", "2025-01-30 10:00", weight=w) for w in (1, 2)] + [_set(20_001, "a", "2025-01-30 10:00", weight=99)]
    pl.merge_into_layers(spark, wh, _bronze(spark, twice))
    want = [r for r in OLD if r[:2] != (20_001, "a")] + twice[2:]
    assert diff(rows_of_spark(tb.read_bronze(spark, wh)), rows_of_spark(_bronze(spark, want))) == ""
    _check_gold(spark, wh)


def test_refreshed_gold_equals_a_rebuild_from_merged_bronze(spark, sf0001):
    got = jobs.incremental_gold_refresh_job(spark, sf0001)
    bronze = jobs.merge_upsert_job(spark, sf0001)
    for name, want in _gold_from(bronze).items():
        assert diff(rows_of_spark(got.where(F.col("gold_table") == name).select(*want.columns)), rows_of_spark(want)) == "", name


def test_a_stopped_publication_is_completed_by_the_next_run(spark, monkeypatch):
    landings = [G.landing(1, "2026-01-11", dt.datetime(2026, 1, 11, 3), 4), G.landing(2, "2026-01-18", dt.datetime(2026, 1, 18, 3), 9)]
    landed, records, _ = G.tables(spark, landings, G.records(1, G.DUMP_A) + G.records(2, G.DUMP_B))
    area = pl.LandingArea(landed, records)
    clock = lambda: dt.datetime(2026, 1, 18, 3)
    runs = {}
    for name in ("whole", "stopped"):
        wh = runs[name] = tb.Warehouse(spark, new_run_root(spark, name))
        pl.refresh(spark, wh, area, area.valid.where("landing_id = 1"), clock=clock)
        if name == "stopped":
            publish = tb.Publication.publish

            def stop(self, table, mode):
                if table == "session_volume":
                    raise RuntimeError("stopped")
                publish(self, table, mode)
                shutil.rmtree(f"{wh.root.removeprefix('file:')}/bronze/sets/start_month=2026-01-01")

            monkeypatch.setattr(tb.Publication, "publish", stop)
            with pytest.raises(RuntimeError):
                pl.refresh(spark, wh, area, clock=clock)
            monkeypatch.undo()
            assert tb.read_bronze(spark, wh).count() == 3
        pl.refresh(spark, wh, area, clock=clock)
    assert tb.read_bronze(spark, runs["stopped"]).count() == 8
    assert tb.complete_publications(spark, runs["stopped"]) == []
    read = [lambda wh: tb.read_bronze(spark, wh), lambda wh: ctl.current_marks(tb.read_control(spark, wh)), lambda wh: jobs.all_gold(spark, wh)]
    for table in read:
        assert diff(rows_of_spark(table(runs["stopped"])), rows_of_spark(table(runs["whole"]))) == ""
    assert tb.read_control(spark, runs["stopped"]).count() == tb.read_control(spark, runs["whole"]).count()


def test_runs_read_only_files_that_reach_past_the_mark(spark):
    landings = [G.landing(i, f"2026-01-{4 + 7 * i}", dt.datetime(2026, 1, 4 + 7 * i, 3), n) for i, n in ((1, 4), (2, 0), (3, 9))]
    landed, records, _ = G.tables(spark, landings, G.records(1, G.DUMP_A) + G.records(3, G.DUMP_B))
    area = pl.LandingArea(landed, records)
    wh = tb.Warehouse(spark, new_run_root(spark, "index"))
    pl.refresh(spark, wh, area, area.valid.where("landing_id = 1"))
    for _ in range(2):
        pl.load_raw(spark, wh, area, area.valid, pl.now_literal())
    index = {r.landing_id: (r.n_records, r.first_end_time, r.last_end_time) for r in tb.read_file_index(spark, wh).collect()}
    first = dt.datetime(2025, 12, 29, 19, 5)
    assert index == {1: (4, first, dt.datetime(2026, 1, 5, 0, 15)), 2: (0, None, None), 3: (9, first, dt.datetime(2026, 1, 12, 13))}
    assert tb.read_file_index(spark, wh).count() == 3 and tb.read_raw(spark, wh).count() == 13
    athletes = spark.createDataFrame([(G.ATHLETE,)], "athlete_id bigint")
    assert pl.new_sets(spark, wh, "next", athletes, tb.read_control(spark, wh)).count() == 4
    assert [r.landing_id for r in spark.read.parquet(wh.staging("next", "files")).collect()] == [3]


def test_a_written_table_leaves_no_shuffle_files(spark, tmp_path):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    shuffled = lambda: {f for d in folders for f in glob.glob(f"{d.getPath()}/**/shuffle_*", recursive=True)}
    before = shuffled()
    assert tb.stage(spark.range(1000).repartition(4, "id"), str(tmp_path / "staged")).count() == 1000
    left = {f for f in shuffled() - before if os.path.getsize(f) > 1000}
    assert not left
