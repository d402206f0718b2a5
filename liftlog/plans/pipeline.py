"""The refresh run: seed, gate, load, merge bronze, rebuild gold, check, advance the mark.

All athletes run in the same Spark jobs; each athlete's outcome is decided
on its own. A failed athlete keeps its published bronze, gold and mark,
while the others go ahead. The mark is written last, so a run that stops
part-way is simply run again: every step before it can be repeated.

Storage: raw is append-only and partitioned by ``dt``, with an index of the
loaded files; bronze is partitioned by the month of ``start_time`` and only the
touched months are rewritten; gold is brought in line with what changed in
bronze; the control table is append-only.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.functions.columns import month_start, parse_wall_clock, week_start
from liftlog.operators import control as ctl
from liftlog.operators import marts, quality
from liftlog.operators.sets import bronze_rows, dedupe_snapshots, few_sets, typed_sets
from liftlog.schemas import BRONZE_COLUMNS, FILE_INDEX_SCHEMA, RAW_SCHEMA
from liftlog.sources import tables as tb
from liftlog.sources.folders import read_landing_folder
from liftlog.sources.landing import export_rows, is_valid_export, plain_path, ragged_files, valid_exports
from liftlog.sources.tables import ATHLETE_GROUP, BRONZE_PARTITION, Publication, Warehouse

# Identity of one file version: a replaced object is a new version.
FILE_IDENTITY = ["file_path", "landed_at", "file_size"]

GOLD_TABLES = ("session_volume", "weekly_totals", "personal_records")


@dataclass
class LandingArea:
    """The landed files and their records, as DataFrames."""

    landed_files: DataFrame
    records: DataFrame

    @property
    def valid(self) -> DataFrame:
        return valid_exports(self.landed_files)


def now_literal(clock: Callable[[], _dt.datetime] | None = None) -> Column:
    """The run's clock as a literal, read once on the driver."""
    value = (clock or _dt.datetime.now)()
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _distinct_values(df: DataFrame, column: str) -> list:
    """Distinct values of a small, calendar-bounded column (dates, months)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def _file_spans(raw: DataFrame) -> DataFrame:
    """Per loaded file: its number of records and their earliest and latest end time."""
    end = parse_wall_clock("end_time")
    return raw.groupBy("landing_id").agg(F.count("*").alias("n_records"), F.min(end).alias("first_end_time"), F.max(end).alias("last_end_time"))


def load_raw(
    spark: SparkSession,
    wh: Warehouse,
    area: LandingArea,
    files: DataFrame,
    loaded_at: Column,
    reject: str = "athlete",
) -> DataFrame:
    """Append every file version in ``files`` not loaded before; return the athletes rejected.

    The file index tells which versions are loaded. A file with a ragged record is
    rejected whole: no record of it reaches raw. With ``reject="athlete"``
    (a scheduled run) nothing else of that athlete is loaded either, so the
    athlete's run fails without changing raw; with ``reject="file"`` only
    the bad files are left out. The append is one write job, so it commits
    whole or not at all. The index follows it; files that a stopped run
    appended without indexing them are found in raw and only indexed. Loading
    again adds nothing.
    """
    run_id = wh.new_run_id()
    todo = files.join(tb.read_file_index(spark, wh), FILE_IDENTITY, "left_anti")
    todo = tb.stage(todo.select("landing_id", "athlete_id", "dt", *FILE_IDENTITY), wh.staging(run_id, "to_load"))
    dates = tb.among("dt", _distinct_values(todo, "dt"))
    appended = tb.stage(tb.read_raw(spark, wh).where(dates).select("landing_id").distinct(), wh.staging(run_id, "appended"))
    fresh = todo.join(appended, "landing_id", "left_anti")
    bad = ragged_files(fresh, area.records)
    key = "landing_id" if reject == "file" else "athlete_id"
    ok = fresh.join(bad.select(key), key, "left_anti")
    rows = export_rows(ok, area.records).withColumn("_loaded_at", loaded_at)
    rows = tb.clustered(rows.select(*[f.name for f in RAW_SCHEMA.fields]), "dt", "landing_id", "record_no")
    tb.append(rows, wh.raw, ["dt"])

    loaded = ok.unionByName(todo.join(appended, "landing_id", "left_semi"))
    spans = _file_spans(tb.read_raw(spark, wh).where(dates))
    entries = loaded.join(spans, "landing_id", "left").withColumn("n_records", F.coalesce("n_records", F.lit(0)))
    tb.append(entries.select(*FILE_INDEX_SCHEMA.names).coalesce(1), wh.file_index)
    return bad.select("athlete_id").distinct()


def load_export_folder(spark: SparkSession, wh: Warehouse, root: str, loaded_at: Column) -> DataFrame:
    """Load the CSV exports below ``root`` into raw; return the files rejected for a ragged record.

    A file is an export if its path below ``root`` matches the export pattern. Its
    athlete and date come from that path, and are NULL where it has none that can
    be read. Raw keeps paths relative to ``root``. Files loaded before are
    skipped, and one replaced since is loaded again.
    """
    run_id = wh.new_run_id()
    landed, records = read_landing_folder(spark, root, wh.staging(run_id, "records"), athlete_id=None)
    base = plain_path(F.lit(root.rstrip("/") + "/"))
    landed = landed.withColumn("file_path", F.substring("file_path", F.length(base) + 1, F.length("file_path")))
    landed = tb.stage(landed.where(is_valid_export(F.col("file_path"))), wh.staging(run_id, "landed"))
    rejected = tb.stage(ragged_files(landed, records).join(landed.select("landing_id", "file_path"), "landing_id"), wh.staging(run_id, "ragged"))
    load_raw(spark, wh, LandingArea(landed, records), landed, loaded_at, reject="file")
    return rejected


def new_sets(spark: SparkSession, wh: Warehouse, run_id: str, athletes: DataFrame, control: DataFrame) -> DataFrame:
    """Stage the set rows that a run brings into bronze.

    Athletes without bronze are built from all of their raw rows, newest copy of
    each set. The others bring their rows past the mark, and only files that
    reach past it are read.
    """
    built = tb.read_bronze(spark, wh).select("athlete_id").distinct().withColumn("built", F.lit(True))
    index = ctl.with_mark(tb.read_file_index(spark, wh).join(athletes, "athlete_id", "left_semi"), control)
    index = index.join(built, "athlete_id", "left").where("built IS NULL OR last_end_time > mark")
    files = tb.stage(index.select("landing_id", "dt", "built", "mark"), wh.staging(run_id, "files"))
    raw = tb.read_raw(spark, wh).where(tb.among("dt", _distinct_values(files, "dt"))).join(files.drop("dt"), "landing_id")
    typed = typed_sets(raw, keep=("dt", "landed_at", "built", "mark")).where("built IS NULL OR end_time > mark")
    return tb.stage(bronze_rows(dedupe_snapshots(typed)), wh.staging(run_id, "new_sets"))


def stage_merge(spark: SparkSession, wh: Warehouse, run_id: str, source: DataFrame) -> DataFrame:
    """Stage a merge of ``source`` into bronze, by athlete and key, for the months it touches.

    Returns the bronze rows with their month and ``kind``: ``kept`` rows stay,
    ``removed`` ones give way to the ``added`` rows of the same key. ``clash``
    marks removed rows that two source rows would replace; their athlete's merge
    must fail. The keys that both sides hold are found first, from the key columns
    alone. They are few where a run brings new workouts, and only they are sent to
    every task.
    """
    source = tb.with_partitions(source.select(*BRONZE_COLUMNS), wh, "bronze")
    target = tb.in_partitions(tb.read_bronze(spark, wh, with_partition=True), source.select(BRONZE_PARTITION).distinct())
    keys = source.where("set_pk IS NOT NULL").groupBy("athlete_id", "set_pk").agg(F.count("*").alias("n"))
    # The planner judges keys by the size of compressed files and would gather millions of them on the driver.
    replaced = keys.join(target.select("athlete_id", "set_pk").hint("merge"), ["athlete_id", "set_pk"], "left_semi")
    replaced = few_sets(replaced, wh.staging(run_id, "replaced"))
    matched = target.join(replaced, ["athlete_id", "set_pk"], "left")
    kind = F.when(F.col("n").isNull(), F.lit("kept")).otherwise(F.lit("removed"))
    target = matched.select(*target.columns, kind.alias("kind"), F.coalesce(F.col("n") > 1, F.lit(False)).alias("clash"))
    added = source.withColumns({"kind": F.lit("added"), "clash": F.lit(False)})
    return tb.stage(target.unionByName(added), wh.staging(run_id, "merge"))


def _clashes(merge: DataFrame) -> DataFrame:
    """Check failures of the athletes whose merge would replace one row by two."""
    return merge.where("clash").select("athlete_id").distinct().select(
        "athlete_id",
        F.lit("bronze").alias("table_name"),
        F.lit("set_pk").alias("column_name"),
        F.lit("merge_single_match").alias("check_name"),
        F.lit(1).cast("bigint").alias("failures"),
    )


def check_sets(spark: SparkSession, wh: Warehouse, run_id: str, bronze: DataFrame, clashes: DataFrame | None = None) -> DataFrame:
    """Run the ten checks on bronze rows and the gold rows they give; stage and return the failures."""
    sessions = marts.session_volume(bronze)
    gold = {"session_volume": sessions, "weekly_totals": marts.weekly_totals(sessions), "personal_records": marts.personal_records(bronze)}
    report = quality.run_checks({"bronze": bronze, **gold}, quality.BRONZE_CHECKS + quality.GOLD_CHECKS)
    return tb.stage(report if clashes is None else report.unionByName(clashes), wh.staging(run_id, "bronze_checks"))


def publish_merge(publication: Publication, merge: DataFrame, failed: DataFrame) -> DataFrame:
    """Add the merged months to the publication; athletes in ``failed`` keep their old rows.

    Returns the changes: the rows added and removed, with their ``kind``. They are
    read from the staged merge, not stored again. The failed athletes are sent to
    every task, so that no row of the merge is shuffled to find them.
    """
    failing = F.broadcast(failed.select("athlete_id").distinct().withColumn("failing", F.lit(True)))
    rows = merge.join(failing, "athlete_id", "left").withColumn("failing", F.coalesce("failing", F.lit(False)))
    after = rows.where((F.col("kind") == "kept") | (F.col("failing") == (F.col("kind") == "removed")))
    changes = rows.where(~F.col("failing") & (F.col("kind") != "kept")).drop("failing", "clash")
    publication.replace_partitions("bronze", after.select(*BRONZE_COLUMNS), changes.select(BRONZE_PARTITION).distinct())
    return changes


def _rows_without(stored: DataFrame, keys: DataFrame) -> DataFrame:
    return stored.join(keys, tb.same(stored, keys, keys.columns), "left_anti")


def _rows_with(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return rows.join(keys, tb.same(rows, keys, keys.columns), "left_semi")


def refresh_gold(spark: SparkSession, publication: Publication, changes: DataFrame) -> DataFrame:
    """Add to the publication the gold rows that changed bronze rows touch; return the failed gold checks.

    ``changes`` are those of a merge that is part of the same publication. A
    workout's rows are computed anew for its athlete and month, a week's from its
    workouts in both months it may span. A record is replaced by a better added
    set; only if its own set was removed are all sets of that athlete and exercise
    read again. Rows that no longer follow from bronze go. Partitions without a
    touched row are left as they are.
    """
    wh = publication.wh
    changes = tb.stage(changes, wh.staging(publication.run_id, "changes"))
    bronze = publication.staged_rows("bronze")
    parts_of = lambda keys, name: tb.with_partitions(keys, wh, name).select(*tb.partition_columns(name)).distinct()
    stored = {name: tb.read_stored(spark, wh, name) for name in GOLD_TABLES}

    starts = changes.select("athlete_id", F.col("start_time").alias("session_start_time"))
    workouts = changes.select("athlete_id", BRONZE_PARTITION).distinct()
    touched = parts_of(starts, "session_volume")
    old = _rows_without(tb.in_partitions(stored["session_volume"], touched), workouts)
    rows = old.drop(*touched.columns).unionByName(marts.session_volume(_rows_with(bronze, workouts)))
    sessions = publication.replace_partitions("session_volume", rows, touched)

    weeks = tb.stage(starts.select("athlete_id", week_start("session_start_time").alias("week_start")).distinct(), wh.staging(publication.run_id, "weeks"))
    ends = weeks.select("athlete_id", F.explode(F.array("week_start", F.col("week_start") + F.expr("INTERVAL 6 DAYS"))).alias("session_start_time"))
    untouched = _rows_without(parts_of(ends, "session_volume"), touched)
    spanned = tb.in_partitions(stored["session_volume"], untouched).unionByName(sessions)
    spanned = spanned.withColumn("week_start", week_start("session_start_time"))
    touched = parts_of(weeks, "weekly_totals")
    old = _rows_without(tb.in_partitions(stored["weekly_totals"], touched), weeks)
    rows = old.drop(*touched.columns).unionByName(marts.weekly_totals(_rows_with(spanned, weeks)))
    weekly = publication.replace_partitions("weekly_totals", rows, touched)

    lifted = changes.where("weight_lbs IS NOT NULL")
    exercises = lifted.select("athlete_id", "exercise_title").distinct()
    touched = parts_of(exercises, "personal_records")
    records = tb.in_partitions(stored["personal_records"], touched)
    as_sets = records.select("athlete_id", "exercise_title", F.col("pr_weight_lbs").alias("weight_lbs"), F.col("pr_reps").alias("reps"), F.col("achieved_at").alias("end_time"))
    removed = lifted.where("kind = 'removed'").select(*as_sets.columns).distinct()
    lost = tb.stage(_rows_with(as_sets, removed).select("athlete_id", "exercise_title"), wh.staging(publication.run_id, "lost_records"))
    lifts = _rows_without(_rows_with(as_sets, exercises), lost).unionByName(lifted.where("kind = 'added'").select(*as_sets.columns))
    if not lost.isEmpty():
        months = changes.select(BRONZE_PARTITION).distinct()
        everything = _rows_without(tb.read_stored(spark, wh, "bronze"), months).unionByName(bronze)
        lifts = lifts.unionByName(_rows_with(everything.select(*as_sets.columns), lost))
    rows = _rows_without(records, exercises).drop(ATHLETE_GROUP).unionByName(marts.personal_records(lifts.withColumn("set_pk", F.lit(None).cast("string"))))
    best = publication.replace_partitions("personal_records", rows, touched)

    athletes = changes.select("athlete_id").distinct()
    rebuilt = {"session_volume": sessions, "weekly_totals": weekly, "personal_records": best}
    rebuilt = {name: df.join(athletes, "athlete_id", "left_semi") for name, df in rebuilt.items()}
    return tb.stage(quality.run_checks(rebuilt, quality.GOLD_CHECKS), wh.staging(publication.run_id, "gold_checks"))


def keep_report(wh: Warehouse, run_id: str, report: DataFrame) -> None:
    """Add a run's check failures to the quality table."""
    tb.append(report.withColumn("run_id", F.lit(run_id)), wh.quality)


def build_gold(
    spark: SparkSession,
    wh: Warehouse,
    run_id: str | None = None,
    bronze: DataFrame | None = None,
    tables: tuple[str, ...] = GOLD_TABLES,
) -> DataFrame:
    """Rebuild whole gold tables from bronze (stored bronze by default) and run their checks.

    All tables are staged and checked, then published together; weekly totals
    are rolled up from the staged sessions. Returns the check failures, which are
    also appended to the quality table; a manual build publishes its result
    whole. The control table is not touched.
    """
    tb.complete_publications(spark, wh)
    run_id = run_id or wh.new_run_id()
    publication = Publication(spark, wh, run_id)
    bronze = tb.read_bronze(spark, wh) if bronze is None else bronze
    staged: dict[str, DataFrame] = {}
    if "session_volume" in tables:
        staged["session_volume"] = publication.replace_table("session_volume", marts.session_volume(bronze))
    if "weekly_totals" in tables:
        sessions = staged.get("session_volume", marts.session_volume(bronze))
        staged["weekly_totals"] = publication.replace_table("weekly_totals", marts.weekly_totals(sessions))
    if "personal_records" in tables:
        staged["personal_records"] = publication.replace_table("personal_records", marts.personal_records(bronze))
    checks = [c for c in quality.GOLD_CHECKS if c[0] in staged]
    report = tb.stage(quality.run_checks(staged, checks), wh.staging(run_id, "gold_checks"))
    publication.commit()
    keep_report(wh, run_id, report)
    return report


def build_bronze(spark: SparkSession, wh: Warehouse, full_refresh: bool = False, run_id: str | None = None) -> DataFrame:
    """Rebuild bronze from raw on demand; the mark never moves.

    With ``full_refresh`` (or no bronze yet for an athlete) bronze is built
    from every loaded export; otherwise rows past each athlete's current mark
    are merged. The checks run on the staged rows and are reported;
    a manual build publishes its result whole, but for athletes whose merge
    would replace one row by two. Returns the check failures.
    """
    tb.complete_publications(spark, wh)
    run_id = run_id or wh.new_run_id()
    publication = Publication(spark, wh, run_id)
    if full_refresh:
        rows = bronze_rows(dedupe_snapshots(typed_sets(tb.read_raw(spark, wh))))
        report = check_sets(spark, wh, run_id, publication.replace_table("bronze", rows))
    else:
        athletes = tb.read_file_index(spark, wh).select("athlete_id").distinct()
        merge = stage_merge(spark, wh, run_id, new_sets(spark, wh, run_id, athletes, tb.read_control(spark, wh)))
        clashes = _clashes(merge)
        report = check_sets(spark, wh, run_id, merge.where("kind <> 'removed'").select(*BRONZE_COLUMNS), clashes)
        publish_merge(publication, merge, clashes)
    publication.commit()
    keep_report(wh, run_id, report)
    return report


def store_bronze(spark: SparkSession, wh: Warehouse, rows: DataFrame) -> None:
    """Replace stored bronze by the given rows."""
    publication = Publication(spark, wh, wh.new_run_id())
    publication.replace_table("bronze", rows)
    publication.commit()


def merge_into_layers(spark: SparkSession, wh: Warehouse, source: DataFrame) -> DataFrame:
    """Merge set rows into stored bronze and bring gold in line; return the failed gold checks.

    Athletes whose merge would replace one row by two keep their tables; other
    failures are reported and withhold nothing. Marks do not move.
    """
    tb.complete_publications(spark, wh)
    publication = Publication(spark, wh, wh.new_run_id())
    merge = stage_merge(spark, wh, publication.run_id, source)
    report = refresh_gold(spark, publication, publish_merge(publication, merge, _clashes(merge)))
    publication.commit()
    keep_report(wh, publication.run_id, report)
    return report


def refresh(
    spark: SparkSession,
    wh: Warehouse,
    area: LandingArea,
    scope: DataFrame | None = None,
    clock: Callable[[], _dt.datetime] | None = None,
    on_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """One scheduled run over the landings in ``scope`` (default: every valid landing).

    Steps, each safe to repeat: complete what a stopped run had begun to publish;
    seed control rows; gate each athlete on its newest export in scope; load raw
    once; stage and check the merged bronze of the athletes with something new;
    stage gold for what changed; then publish bronze, gold and, last, the new
    marks of the athletes that passed. When no athlete has anything new, the run
    ends after the gate and writes no layer. ``on_step`` is called with each step's
    name after it finishes.

    Returns one row per athlete with an export in scope: ``outcome``
    (``loaded``, ``nothing_new`` or ``failed``) and its current mark after
    the run.
    """
    step = on_step or (lambda name: None)
    tb.complete_publications(spark, wh)
    run_id = wh.new_run_id()
    run_ts = now_literal(clock)
    scope = area.valid if scope is None else scope

    control = tb.read_control(spark, wh)
    seeds = tb.stage(ctl.seed_control(control, area.landed_files), wh.staging(run_id, "seeds"))
    tb.append(seeds, wh.control)
    step("seed")

    control = tb.read_control(spark, wh)
    gate = tb.stage(ctl.new_data_gate(ctl.newest_landings(scope), area.records, control), wh.staging(run_id, "gate"))
    step("gate")

    go = gate.where(~F.col("failed") & F.col("has_new")).select("athlete_id")
    if go.isEmpty():
        return _outcomes(spark, wh, gate, go)
    files = scope.join(go, "athlete_id", "left_semi")
    rejected = tb.stage(load_raw(spark, wh, area, files, run_ts), wh.staging(run_id, "rejected"))
    step("load")

    loading = tb.stage(go.join(rejected, "athlete_id", "left_anti"), wh.staging(run_id, "loading"))
    merge = stage_merge(spark, wh, run_id, new_sets(spark, wh, run_id, loading, control))
    candidate = merge.where("kind <> 'removed'").join(loading, "athlete_id", "left_semi").select(*BRONZE_COLUMNS)
    report = check_sets(spark, wh, run_id, candidate, _clashes(merge))
    failed = tb.stage(quality.failed_entities(report), wh.staging(run_id, "failed"))
    keep_report(wh, run_id, report)
    step("check")

    publication = Publication(spark, wh, run_id)
    gold_report = refresh_gold(spark, publication, publish_merge(publication, merge, failed))
    passed = loading.join(failed, "athlete_id", "left_anti")
    publication.append("control", ctl.advance_rows(gate.join(passed, "athlete_id", "left_semi"), run_ts))
    steps = {"bronze": "bronze", GOLD_TABLES[-1]: "gold", "control": "advance"}
    publication.commit(lambda table: table in steps and step(steps[table]))
    keep_report(wh, run_id, gold_report)

    return _outcomes(spark, wh, gate, rejected.unionByName(failed))


def _outcomes(spark: SparkSession, wh: Warehouse, gate: DataFrame, failed: DataFrame) -> DataFrame:
    """Each gated athlete's outcome and current mark, given the athletes that failed after the gate."""
    bad = failed.distinct().withColumn("_bad", F.lit(True))
    current = ctl.current_marks(tb.read_control(spark, wh)).where(F.col("pipeline_name") == ctl.PIPELINE_NAME)
    outcome = (
        F.when(F.col("failed"), F.lit("failed"))
        .when(~F.col("has_new"), F.lit("nothing_new"))
        .when(F.col("_bad"), F.lit("failed"))
        .otherwise(F.lit("loaded"))
    )
    return (
        gate.join(bad, "athlete_id", "left")
        .join(current.select("athlete_id", "last_watermark_ts", "rows_loaded_last_run"), "athlete_id", "left")
        .select("athlete_id", outcome.alias("outcome"), "last_watermark_ts", "rows_loaded_last_run")
    )


def replay_all_exports(
    spark: SparkSession,
    wh: Warehouse,
    area: LandingArea,
    clock: Callable[[], _dt.datetime] | None = None,
) -> DataFrame:
    """Run the refresh once per landing, in landing order, with state carried over.

    Round ``k`` runs every athlete's ``k``-th valid landing (by ``dt``, then
    ``landed_at``) together, so the number of runs is the largest number of
    landings of one athlete, not the number of files. Returns the final
    outcomes of the last round each athlete took part in.
    """
    from pyspark.sql import Window

    order = Window.partitionBy("athlete_id").orderBy("dt", "landed_at", "landing_id")
    valid = area.valid.withColumn("_round", F.row_number().over(order))
    rounds = tb.stage(valid, wh.staging(wh.new_run_id(), "rounds"))
    n = rounds.agg(F.max("_round")).first()[0] or 0
    outcomes = None
    for k in range(1, n + 1):
        scope = rounds.where(F.col("_round") == k).drop("_round")
        out = refresh(spark, wh, area, scope, clock)
        out = tb.stage(out.withColumn("round", F.lit(k)), wh.staging(wh.new_run_id(), f"outcome_{k}"))
        outcomes = out if outcomes is None else outcomes.unionByName(out)
    return outcomes
