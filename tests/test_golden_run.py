"""The weekly run over two small exports, then a full refresh, with exact expected tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import golden as G
from liftlog.config import new_run_root
from liftlog.operators import control as ctl
from liftlog.plans import pipeline as pl
from liftlog.sources import tables as tb


def _clock(day):
    return lambda: dt.datetime(2026, 1, day, 3, 0)


@pytest.fixture(scope="module")
def run(spark):
    land_a = G.landing(1, "2026-01-11", dt.datetime(2026, 1, 11, 3, 0), len(G.DUMP_A))
    land_b = G.landing(2, "2026-01-18", dt.datetime(2026, 1, 18, 3, 0), len(G.DUMP_B))
    recs = G.records(1, G.DUMP_A) + G.records(2, G.DUMP_B)
    landed, records, _ = G.tables(spark, [land_a, land_b], recs)
    area = pl.LandingArea(landed, records)
    wh = tb.Warehouse(spark, new_run_root(spark, "golden"))
    first = area.valid.where(F.col("landing_id") == 1)
    out_a = pl.refresh(spark, wh, area, scope=first, clock=_clock(11)).collect()
    state_a = (tb.read_raw(spark, wh).count(), tb.read_bronze(spark, wh).count())
    out_b = pl.refresh(spark, wh, area, clock=_clock(18)).collect()
    return spark, wh, area, out_a, state_a, out_b


def test_first_export(run):
    _, _, _, out_a, state_a, _ = run
    assert state_a == (4, 4)
    assert [(r.outcome, r.last_watermark_ts, r.rows_loaded_last_run) for r in out_a] == [("loaded", dt.datetime(2026, 1, 5, 0, 15), 4)]


def test_second_export_ignores_backdated_set(run):
    spark, wh, _, _, _, out_b = run
    assert tb.read_raw(spark, wh).count() == 13
    assert tb.read_bronze(spark, wh).count() == 8
    assert tb.read_bronze(spark, wh).where(F.col("title") == "Backdated").count() == 0
    assert [(r.outcome, r.last_watermark_ts, r.rows_loaded_last_run) for r in out_b] == [("loaded", dt.datetime(2026, 1, 12, 13, 0), 4)]


def test_rounded_weight_and_key(run):
    spark, wh, _, _, _, _ = run
    row = tb.read_bronze(spark, wh).where(F.col("set_pk") == "a91bb59e8c7e55ffaf194bcfdc38671a").first()
    assert (row.weight_lbs, row.rpe) == (Decimal(138), Decimal(9))


def test_gold_tables(run):
    spark, wh, _, _, _, _ = run
    sessions = sorted(tuple(r)[1:] for r in tb.read_gold(spark, wh, "session_volume").collect())
    assert sessions == [
        (dt.datetime(2025, 12, 29, 18, 0), dt.datetime(2025, 12, 29, 19, 5), "Push 💪", 3, Decimal(1640), Decimal(15), Decimal(600), 2.5),
        (dt.datetime(2026, 1, 4, 23, 30), dt.datetime(2026, 1, 5, 0, 15), "Ride", 1, None, None, Decimal(2700), 10.25),
        (dt.datetime(2026, 1, 12, 12, 0), dt.datetime(2026, 1, 12, 13, 0), "Pull", 4, Decimal(2604), Decimal(35), None, None),
    ]
    weeks = sorted(tuple(r)[1:] for r in tb.read_gold(spark, wh, "weekly_totals").collect())
    assert weeks == [
        (dt.datetime(2025, 12, 29), 2, Decimal(1640), 4, Decimal(3300), 12.75),
        (dt.datetime(2026, 1, 12), 1, Decimal(2604), 4, None, None),
    ]
    prs = sorted(tuple(r)[1:] for r in tb.read_gold(spark, wh, "personal_records").collect())
    assert prs == [
        ("Bench Press", Decimal(138), Decimal(5), dt.datetime(2025, 12, 29, 19, 5)),
        ("Row", Decimal(100), Decimal(9), dt.datetime(2026, 1, 12, 13, 0)),
    ]


def test_rerun_changes_nothing(run):
    spark, wh, area, _, _, _ = run
    before = (tb.read_raw(spark, wh).count(), tb.read_bronze(spark, wh).count(), tb.read_control(spark, wh).count())
    out = pl.refresh(spark, wh, area, clock=_clock(19)).collect()
    assert [r.outcome for r in out] == ["nothing_new"]
    assert (tb.read_raw(spark, wh).count(), tb.read_bronze(spark, wh).count(), tb.read_control(spark, wh).count()) == before


def test_full_refresh_picks_up_backdated_set_and_keeps_mark(run):
    spark, wh, _, _, _, _ = run
    marks_before = ctl.current_marks(tb.read_control(spark, wh)).collect()
    pl.build_bronze(spark, wh, full_refresh=True)
    assert tb.read_bronze(spark, wh).count() == 9
    assert ctl.current_marks(tb.read_control(spark, wh)).collect() == marks_before
