"""Jobs over a folder of landed tables: one function of ``(spark, tables_dir)`` per query.

``tables_dir`` holds ``landed_files``, ``export_records`` and
``pipeline_marks`` as Parquet. Jobs that keep state (raw, bronze, gold,
control) write it under a fresh folder of the shared checkpoint root and
return the stored result; the others return a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.config import new_run_root
from liftlog.operators import approx, control as ctl, marts, quality, sets
from liftlog.operators.models import classify_exercise_kind, flag_unit_outliers, forecast_weekly_volume, suggest_next_weight
from liftlog.plans import maintenance
from liftlog.plans import pipeline as pl
from liftlog.schemas import BRONZE_COLUMNS, CONTROL_COLUMNS, GOLD_SCHEMAS, TYPED_COLUMNS
from liftlog.sources import landing as ld
from liftlog.sources import tables as tb
from liftlog.sources.tables import Warehouse


def read_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    d = tables_dir.rstrip("/")
    return (
        spark.read.parquet(f"{d}/landed_files.parquet"),
        spark.read.parquet(f"{d}/export_records.parquet"),
        spark.read.parquet(f"{d}/pipeline_marks.parquet"),
    )


def landing_area(spark: SparkSession, tables_dir: str) -> pl.LandingArea:
    landed, records, _ = read_tables(spark, tables_dir)
    return pl.LandingArea(landed, records)


def _marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_tables(spark, tables_dir)[2].select(*CONTROL_COLUMNS)


def loaded_rows(area: pl.LandingArea) -> DataFrame:
    """Raw rows of every valid export, ragged files left out (what a full load holds)."""
    valid = area.valid
    return ld.export_rows(valid, area.records, ld.ragged_files(valid, area.records))


def typed(area: pl.LandingArea) -> DataFrame:
    return sets.typed_sets(loaded_rows(area))


def full_bronze(area: pl.LandingArea) -> DataFrame:
    """Bronze as a full refresh computes it, without storing anything."""
    return sets.bronze_rows(sets.dedupe_snapshots(typed(area)))


def _sessions(area: pl.LandingArea) -> DataFrame:
    return marts.session_volume(full_bronze(area))


def _weekly(area: pl.LandingArea) -> DataFrame:
    return marts.weekly_totals(_sessions(area))


def _warehouse(spark: SparkSession, name: str, tables_dir: str | None = None) -> Warehouse:
    """A fresh warehouse; with ``tables_dir`` its control table starts as the landed marks."""
    wh = Warehouse(spark, new_run_root(spark, name))
    if tables_dir is not None:
        tb.append(_marks(spark, tables_dir), wh.control)
    return wh


# Landing area -------------------------------------------------------------------


def list_landed_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.list_landed_files(landing_area(spark, tables_dir).landed_files)


def reject_ragged_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    area = landing_area(spark, tables_dir)
    return ld.ragged_files(area.valid, area.records)


def header_mismatch_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.header_mismatch_files(landing_area(spark, tables_dir).valid)


def landing_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.landing_inventory(landing_area(spark, tables_dir).landed_files)


def export_cadence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days and missed weeks between consecutive exports."""
    return ld.export_cadence(landing_area(spark, tables_dir).valid)


def land_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every valid export under athlete and date folders, then read the area back."""
    area = landing_area(spark, tables_dir)
    root = new_run_root(spark, "snapshots")
    ld.land_snapshot(ld.export_rows(area.valid, area.records), root, area.valid)
    return ld.read_snapshot(spark, root)


def load_raw_once_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every valid export into an empty raw table, then load again (which adds nothing)."""
    area = landing_area(spark, tables_dir)
    wh = _warehouse(spark, "load")
    for _ in range(2):
        pl.load_raw(spark, wh, area, area.valid, pl.now_literal(), reject="file")
    from liftlog.schemas import RAW_COLUMNS

    return tb.read_raw(spark, wh).select(*RAW_COLUMNS)


# Typing and bronze ---------------------------------------------------------------


def typed_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed(landing_area(spark, tables_dir)).select(*TYPED_COLUMNS)


def dedupe_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_bronze(landing_area(spark, tables_dir))


def full_refresh_rebuild_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw, rebuild bronze from every loaded export, check, publish; marks unchanged."""
    area = landing_area(spark, tables_dir)
    wh = _warehouse(spark, "full-refresh", tables_dir)
    pl.load_raw(spark, wh, area, area.valid, pl.now_literal(), reject="file")
    pl.build_bronze(spark, wh, full_refresh=True)
    return tb.read_bronze(spark, wh)


def build_bronze_only_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw holds every valid landing and bronze is absent; build bronze without moving a mark."""
    area = landing_area(spark, tables_dir)
    wh = _warehouse(spark, "build-bronze", tables_dir)
    pl.load_raw(spark, wh, area, area.valid, pl.now_literal(), reject="file")
    pl.build_bronze(spark, wh)
    return tb.read_bronze(spark, wh)


def build_gold_only_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the three gold tables from stored bronze; row counts per table and athlete."""
    area = landing_area(spark, tables_dir)
    wh = _warehouse(spark, "build-gold", tables_dir)
    pl.load_raw(spark, wh, area, area.valid, pl.now_literal(), reject="file")
    pl.build_bronze(spark, wh, full_refresh=True)
    pl.build_gold(spark, wh)
    parts = [
        tb.read_gold(spark, wh, name).groupBy("athlete_id").agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("gold_table"), "athlete_id", "n_rows"
        )
        for name in pl.GOLD_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _older_bronze_and_news(area: pl.LandingArea, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Stage the bronze of all but each athlete's newest export, and the newest one's sets past that bronze's latest end time."""
    newest = F.broadcast(ctl.newest_landings(area.valid))
    rows = typed(area)
    older = rows.join(newest, ["athlete_id", "landing_id"], "left_anti")
    target = tb.stage(sets.bronze_rows(sets.dedupe_snapshots(older)), wh.staging("merge", "target"))
    marks = target.groupBy("athlete_id").agg(F.max("end_time").alias("_m"))
    source = (
        rows.join(newest, ["athlete_id", "landing_id"], "left_semi")
        .join(F.broadcast(marks), "athlete_id", "left")
        .where(F.col("end_time") > F.coalesce(F.col("_m"), ctl.seed_mark()))
    )
    return target, tb.stage(sets.bronze_rows(source), wh.staging("merge", "source"))


def merge_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each athlete's newest export, past the target's latest end time, into the older bronze."""
    wh = _warehouse(spark, "merge")
    return ctl.merge_upsert(*_older_bronze_and_news(landing_area(spark, tables_dir), wh))


def incremental_gold_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each athlete's newest export into stored bronze and refresh the gold rows it touches; return all of gold."""
    wh = _warehouse(spark, "gold-refresh")
    target, source = _older_bronze_and_news(landing_area(spark, tables_dir), wh)
    pl.store_bronze(spark, wh, target)
    pl.build_gold(spark, wh)
    pl.merge_into_layers(spark, wh, source)
    return all_gold(spark, wh)


def all_gold(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The three gold tables together; columns that a table lacks are NULL."""
    columns = {f.name: f.dataType for schema in GOLD_SCHEMAS.values() for f in schema.fields}
    parts = []
    for name in pl.GOLD_TABLES:
        rows = tb.read_gold(spark, wh, name)
        values = [F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in columns.items()]
        parts.append(rows.select(F.lit(name).alias("gold_table"), *values))
    return reduce(DataFrame.unionByName, parts)


def quarantine_bad_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rows that would fail the bronze checks to the quarantine table and return it."""
    area = landing_area(spark, tables_dir)
    wh = _warehouse(spark, "quarantine")
    tb.append(sets.quarantine_bad_rows(loaded_rows(area)), wh.quarantine)
    return spark.read.parquet(wh.quarantine)


def key_collision_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sets.key_collision_report(loaded_rows(landing_area(spark, tables_dir)))


def parse_failure_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sets.parse_failure_profile(loaded_rows(landing_area(spark, tables_dir)))


def session_title_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sets.session_title_conflicts(full_bronze(landing_area(spark, tables_dir)))


def exercise_name_normalization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    area = landing_area(spark, tables_dir)
    return sets.exercise_name_normalization(ld.export_rows(area.valid, area.records))


def late_rows_ignored_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    area = landing_area(spark, tables_dir)
    return sets.late_rows_ignored(typed(area), area.valid)


def export_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    area = landing_area(spark, tables_dir)
    return sets.export_diff(loaded_rows(area), area.valid)


# Control table -----------------------------------------------------------------


def seed_control_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed the control table twice (the second adds nothing) and return it."""
    area = landing_area(spark, tables_dir)
    wh = _warehouse(spark, "seed", tables_dir)
    for _ in range(2):
        run = wh.new_run_id()
        seeds = tb.stage(ctl.seed_control(tb.read_control(spark, wh), area.landed_files), wh.staging(run, "seeds"))
        tb.append(seeds, wh.control)
    return tb.read_control(spark, wh)


def current_marks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctl.current_marks(_marks(spark, tables_dir))


def new_data_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    area = landing_area(spark, tables_dir)
    return ctl.new_data_gate(ctl.newest_landings(area.valid), area.records, _marks(spark, tables_dir))


def rows_past_mark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    area = landing_area(spark, tables_dir)
    return ctl.rows_past_mark(typed(area), _marks(spark, tables_dir)).select(*TYPED_COLUMNS)


def advance_watermark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each athlete's new mark to a copy of the control table; return the appended rows."""
    area = landing_area(spark, tables_dir)
    wh = _warehouse(spark, "advance", tables_dir)
    run = wh.new_run_id()
    gate = tb.stage(
        ctl.new_data_gate(ctl.newest_landings(area.valid), area.records, tb.read_control(spark, wh)),
        wh.staging(run, "gate"),
    )
    rows = tb.stage(ctl.advance_rows(gate, pl.now_literal()), wh.staging(run, "advance"))
    tb.append(rows, wh.control)
    return rows


# Checks -------------------------------------------------------------------------


def check_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(full_bronze(landing_area(spark, tables_dir)), "set_pk")


def check_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(full_bronze(landing_area(spark, tables_dir)), ["set_pk", "start_time", "end_time"])


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten checks over a full-refresh bronze, computed once and staged for the four tables."""
    wh = _warehouse(spark, "quality")
    bronze = tb.stage(full_bronze(landing_area(spark, tables_dir)), wh.staging(wh.new_run_id(), "bronze"))
    sessions = marts.session_volume(bronze)
    return quality.quality_report(bronze, sessions, marts.personal_records(bronze), marts.weekly_totals(sessions))


# Gold ---------------------------------------------------------------------------


def _gold_job(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    area = landing_area(spark, tables_dir)
    wh = _warehouse(spark, name)
    pl.build_gold(spark, wh, bronze=full_bronze(area), tables=(name,))
    return tb.read_gold(spark, wh, name)


def session_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_job(spark, tables_dir, "session_volume")


def weekly_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_job(spark, tables_dir, "weekly_totals")


def personal_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_job(spark, tables_dir, "personal_records")


def weekly_totals_ordered_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.weekly_totals_ordered(_weekly(landing_area(spark, tables_dir)))


# Analytics ----------------------------------------------------------------------


def pr_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.pr_history(full_bronze(landing_area(spark, tables_dir)))


def training_streaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.training_streaks(_weekly(landing_area(spark, tables_dir)))


def session_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.session_gaps(_sessions(landing_area(spark, tables_dir)))


def monthly_exercise_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.monthly_exercise_volume(full_bronze(landing_area(spark, tables_dir)))


def exercise_popularity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.exercise_popularity(full_bronze(landing_area(spark, tables_dir)))


def set_type_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.set_type_mix(full_bronze(landing_area(spark, tables_dir)))


def effort_by_exercise_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.effort_by_exercise(full_bronze(landing_area(spark, tables_dir)))


def cardio_pace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.cardio_pace(_sessions(landing_area(spark, tables_dir)))


def superset_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.superset_summary(full_bronze(landing_area(spark, tables_dir)))


def workout_duration_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.workout_duration_stats(_sessions(landing_area(spark, tables_dir)))


def monthly_volume_leaders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.monthly_volume_leaders(full_bronze(landing_area(spark, tables_dir)))


def approx_weekly_active_athletes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_weekly_active_athletes(full_bronze(landing_area(spark, tables_dir)))


def approx_session_volume_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_session_volume_quantiles(_sessions(landing_area(spark, tables_dir)))


def approx_top_exercises_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_exercises(full_bronze(landing_area(spark, tables_dir)))


def forecast_weekly_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_weekly_volume(_weekly(landing_area(spark, tables_dir)))


def classify_exercise_kind_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_exercise_kind(full_bronze(landing_area(spark, tables_dir)))


def flag_unit_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_unit_outliers(full_bronze(landing_area(spark, tables_dir)))


def strength_standing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.strength_standing(marts.personal_records(full_bronze(landing_area(spark, tables_dir))))


def training_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.training_load(_sessions(landing_area(spark, tables_dir)))


def suggest_next_weight_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _warehouse(spark, "next-weight")
    return suggest_next_weight(tb.stage(full_bronze(landing_area(spark, tables_dir)), wh.staging("weights", "bronze")))


# Runs ---------------------------------------------------------------------------


def weekly_refresh_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled run on empty raw, bronze and gold, with the landed marks as control."""
    area = landing_area(spark, tables_dir)
    wh = _warehouse(spark, "weekly", tables_dir)
    out = pl.refresh(spark, wh, area)
    return tb.stage(out, wh.staging(wh.new_run_id(), "outcome"))


def replay_all_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing replayed in order; the bronze each athlete ends with."""
    area = landing_area(spark, tables_dir)
    wh = _warehouse(spark, "replay", tables_dir)
    pl.replay_all_exports(spark, wh, area)
    return tb.read_bronze(spark, wh)


def incremental_vs_full_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multiset difference between replayed (incremental) bronze and a full refresh."""
    incremental = replay_all_exports_job(spark, tables_dir)
    full = full_bronze(landing_area(spark, tables_dir))
    return bronze_difference(incremental, full)


def bronze_difference(incremental: DataFrame, full: DataFrame) -> DataFrame:
    """Per (athlete, key, side), how many more copies of whole rows one side holds.

    Rows are grouped on all columns (NULL groups with NULL), counted on each
    side in one aggregate, and the excess is summed per key.
    """
    both = incremental.select(*BRONZE_COLUMNS, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        full.select(*BRONZE_COLUMNS, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    per_row = both.groupBy(*BRONZE_COLUMNS).agg((F.sum("_a") - F.sum("_b")).alias("_d")).where(F.col("_d") != 0)
    side = F.when(F.col("_d") > 0, F.lit("only_incremental")).otherwise(F.lit("only_full"))
    return per_row.groupBy("athlete_id", "set_pk", side.alias("side")).agg(F.sum(F.abs("_d")).cast("bigint").alias("n"))


# Upkeep -------------------------------------------------------------------------


def loaded_file_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of all loaded exports, and whether the next run has to read them."""
    area = landing_area(spark, tables_dir)
    wh = _warehouse(spark, "index")
    pl.load_raw(spark, wh, area, area.valid, pl.now_literal(), reject="file")
    marks = weekly_refresh_run_job(spark, tables_dir).select("athlete_id", "last_watermark_ts")
    past = F.coalesce(F.col("last_end_time") > F.col("last_watermark_ts"), F.lit(False))
    return tb.read_file_index(spark, wh).join(marks, "athlete_id", "left").select(
        "landing_id", "athlete_id", "n_records", "first_end_time", "last_end_time", past.alias("past_mark")
    )


def apply_source_deletions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-refresh bronze and gold without the sets that athletes deleted in their app."""
    area = landing_area(spark, tables_dir)
    wh = _warehouse(spark, "deletions", tables_dir)
    pl.store_bronze(spark, wh, full_bronze(area))
    pl.build_gold(spark, wh)
    maintenance.apply_source_deletions(spark, wh, area)
    return tb.read_bronze(spark, wh)


def recover_blocked_athletes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the weekly refresh, then load the athletes that it left out."""
    area = landing_area(spark, tables_dir)
    wh = _warehouse(spark, "recovery", tables_dir)
    outcomes = tb.stage(pl.refresh(spark, wh, area), wh.staging("recovery", "outcomes"))
    return maintenance.recover_athletes(spark, wh, area, outcomes.where("outcome = 'failed'"), pl.now_literal())
