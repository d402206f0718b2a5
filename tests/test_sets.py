"""Set operators over overlapping exports, on rows made up for the tests."""

import datetime as dt

import pytest

import golden as G
from liftlog.operators import sets
from liftlog.plans import jobs
from liftlog.plans import pipeline as pl

WARMUP, BENCH, CYCLING, RIDE = G.DUMP_A
EDITED = (*WARMUP[:9], "96", *WARMUP[10:])
NO_INDEX = (*BENCH[:7], None, *BENCH[8:])


@pytest.fixture
def area(spark):
    """Three exports: one set is edited and changed back, one goes, one is there twice in the second export."""
    dumps = [[WARMUP, BENCH, CYCLING, RIDE, NO_INDEX, NO_INDEX], [EDITED, CYCLING, RIDE, RIDE], [WARMUP, CYCLING, RIDE]]
    landings = [G.landing(i, f"2026-01-{4 + 7 * i:02}", dt.datetime(2026, 1, 4 + 7 * i, 3), len(d)) for i, d in enumerate(dumps, 1)]
    return pl.LandingArea(*G.tables(spark, landings, [r for i, d in enumerate(dumps, 1) for r in G.records(i, d)])[:2])


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.mark.parametrize("most", [sets.BROADCAST_SETS, 0])
def test_sets_come_from_their_newest_export(area, monkeypatch, most):
    monkeypatch.setattr(sets, "BROADCAST_SETS", most)
    kept = sets.dedupe_snapshots(jobs.typed(area))
    rows = sorted((r.landing_id, r.record_no) for r in kept.collect())
    assert rows == [(1, 2), (1, 5), (1, 6), (3, 1), (3, 2), (3, 3)]


def test_whole_rows_are_not_shuffled_to_find_the_newest_copy(area):
    typed = jobs.typed(area)
    assert _shuffles(sets.dedupe_snapshots(typed)) == 2 * _shuffles(typed)


def test_changes_between_exports_need_one_shuffle_of_digests(area):
    changes = sets.export_diff(jobs.loaded_rows(area), area.valid)
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert sum("key#" in line for line in plan.splitlines() if "Exchange hashpartitioning" in line) == 1
    names = {r.set_pk: f"{r.exercise_title}{r.set_index}" for r in jobs.typed(area).where("set_pk IS NOT NULL").collect()}
    found = sorted((r.landing_id, names[r.set_pk], r.change) for r in changes.collect())
    assert found == [
        (2, "Bench Press0", "changed"),
        (2, "Bench Press1", "removed"),
        (2, "Cycling0", "removed"),
        (3, "Bench Press0", "changed"),
        (3, "Cycling0", "added"),
    ]


def test_repeated_keys_are_reported_with_whether_they_are_identical(area):
    report = sets.key_collision_report(jobs.loaded_rows(area)).collect()
    assert [(r.landing_id, r.athlete_id, r.n, r.identical_records) for r in report] == [(2, G.ATHLETE, 2, True)]
