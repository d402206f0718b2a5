"""Typed set rows and the reports that work on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlog.config import new_run_root
from liftlog.functions.columns import (
    blank_to_null,
    decimal_double,
    normalize_title,
    parse_wall_clock,
    surrogate_key,
    whole_number,
)
from liftlog.schemas import BRONZE_COLUMNS, EXPORT_FIELDS, SET_FIELDS, TYPED_COLUMNS
from liftlog.sources.tables import same, stage

# Columns typed as whole numbers and the one typed as a double.
WHOLE_FIELDS = ["set_index", "weight_lbs", "reps", "duration_seconds", "rpe"]
NUMERIC_FIELDS = ["set_index", "weight_lbs", "reps", "distance_miles", "duration_seconds", "rpe"]

# Most sets that are sent to every task to filter rows by, about 100 bytes each.
BROADCAST_SETS = 2_000_000


def typed_columns(scale: int = 0) -> list:
    """The expressions that turn the fourteen texts into the typed set columns.

    The key hashes the raw, untrimmed texts, so it is computed before any
    cast. A bad value becomes NULL and no row is dropped.
    """
    return [
        surrogate_key("start_time", "exercise_title", "set_index").alias("set_pk"),
        F.col("title"),
        parse_wall_clock("start_time").alias("start_time"),
        parse_wall_clock("end_time").alias("end_time"),
        blank_to_null("description").alias("description"),
        F.col("exercise_title"),
        blank_to_null("superset_id").alias("superset_id"),
        blank_to_null("exercise_notes").alias("exercise_notes"),
        whole_number("set_index").alias("set_index"),
        F.col("set_type"),
        whole_number("weight_lbs", scale).alias("weight_lbs"),
        whole_number("reps").alias("reps"),
        decimal_double("distance_miles").alias("distance_miles"),
        whole_number("duration_seconds").alias("duration_seconds"),
        whole_number("rpe", scale).alias("rpe"),
    ]


def typed_sets(raw: DataFrame, keep: tuple[str, ...] = ("dt", "landed_at"), scale: int = 0) -> DataFrame:
    """Type raw export rows into set rows with a surrogate key.

    ``raw`` has ``landing_id, record_no, athlete_id`` and the fourteen texts;
    columns named in ``keep`` (file order, load time) pass through for the
    steps that need them. ``workout`` is equal for all sets of a workout, and for
    all copies of a set; it is NULL where the key is.
    """
    passthrough = [c for c in keep if c in raw.columns]
    # The key's text begins with the start, so what stands before its first bar follows from the key.
    start = F.xxhash64(F.substring_index("start_time", "|", 1))
    keyed = F.col("start_time").isNotNull() & F.col("exercise_title").isNotNull() & F.col("set_index").isNotNull()
    return raw.select("landing_id", "record_no", "athlete_id", *typed_columns(scale), F.when(keyed, start).alias("workout"), *passthrough)


def few_sets(keys: DataFrame, path: str) -> DataFrame:
    """Store keys that are expected to be few at ``path``; joins send them to every task, or shuffle both sides if they are many."""
    keys = stage(keys, path)
    return F.broadcast(keys) if keys.count() <= BROADCAST_SETS else keys.hint("merge")


def _key_digest() -> list:
    """Aggregates that are equal for two groups of rows if their keys are, in any order."""
    key = F.xxhash64("set_pk")
    # Sums of 32 bits do not overflow.
    halves = key.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(key, 32)
    return [F.count("*").alias("n"), F.sum(halves[0]).alias("low"), F.sum(halves[1]).alias("high"), F.bit_xor(F.xxhash64("set_pk", F.lit(1))).alias("mixed")]


def dedupe_snapshots(typed: DataFrame) -> DataFrame:
    """Keep each set's rows from the newest export that holds it.

    Sets are grouped by ``(athlete_id, set_pk)``; the newest landing is the
    greatest ``dt``, then the latest ``landed_at`` (``landing_id`` breaks a
    full tie). All rows of that landing stay, so a key repeated inside one
    export stays repeated and is left for the unique check.

    All rows of an athlete's newest export stay, since no later one can hold
    their keys. Of older exports only the sets that every later one lacks stay,
    which full-history exports make few. To find them, the exports' copies of each
    workout are compared by a digest of their keys, and single sets only in the
    workouts whose copies differ or that the newest export lacks. Whole rows are
    filtered where they are read and are shuffled only if too many sets are left to
    send to every task.
    """
    spark = typed.sparkSession
    root = new_run_root(spark, "dedupe")
    landings = typed.select("athlete_id", "landing_id", "dt", "landed_at").distinct()
    landings = landings.groupBy("athlete_id", "landing_id").agg(F.max(F.struct("dt", "landed_at")).alias("landed"))
    age = F.row_number().over(Window.partitionBy("athlete_id").orderBy(F.desc("landed"), F.desc("landing_id")))
    landings = stage(landings.select("athlete_id", "landing_id", age.alias("age")), f"{root}/landings")

    in_landing, in_workout = ["athlete_id", "landing_id"], ["athlete_id", "workout"]
    copies = typed.groupBy(*in_landing, "workout").agg(*_key_digest())
    copies = copies.join(F.broadcast(landings), same(copies, landings, in_landing)).select(copies.athlete_id, "workout", "age", F.struct("n", "low", "high", "mixed").alias("digest"))
    differing = copies.groupBy(*in_workout).agg(F.min("age").alias("age"), F.min("digest").alias("least"), F.max("digest").alias("most"))
    differing = few_sets(differing.where("age > 1 OR least <> most").select(*in_workout), f"{root}/differing")

    unsettled = typed.join(differing, same(typed, differing, in_workout), "left_semi")
    aged = unsettled.select(*in_landing, "set_pk")
    aged = aged.join(F.broadcast(landings), same(aged, landings, in_landing)).select(aged.athlete_id, "set_pk", "age")
    older = aged.groupBy("athlete_id", "set_pk").agg(F.min("age").alias("age")).where("age > 1")
    holders = landings.select(F.col("athlete_id").alias("of_athlete"), "landing_id", F.col("age").alias("of_age"))
    older = older.join(F.broadcast(holders), F.col("athlete_id").eqNullSafe(F.col("of_athlete")) & (F.col("age") == F.col("of_age")))
    older = few_sets(older.select("athlete_id", "landing_id", "set_pk"), f"{root}/only_in_older")

    newest = landings.where("age = 1")
    from_newest = typed.join(F.broadcast(newest), same(typed, newest, in_landing), "left_semi")
    return from_newest.unionByName(unsettled.join(older, same(unsettled, older, [*in_landing, "set_pk"]), "left_semi"))


def bronze_rows(df: DataFrame) -> DataFrame:
    """Project to the bronze columns, in order."""
    return df.select(*BRONZE_COLUMNS)


def quarantine_bad_rows(raw: DataFrame) -> DataFrame:
    """Typed rows that would fail the bronze checks, with the file and the reasons.

    Reasons, in order: ``null_key``, ``bad_start_time``, ``bad_end_time``,
    ``bad_number`` (a whole-number field NULL although its text is present)
    and ``bad_distance`` (the same for ``distance_miles``).
    """

    def present(c: str):
        return F.col(f"_raw_{c}").isNotNull() & (F.col(f"_raw_{c}") != "")

    typed = raw.select(
        "landing_id",
        "record_no",
        "athlete_id",
        "file_path",
        *typed_columns(),
        *[F.col(c).alias(f"_raw_{c}") for c in NUMERIC_FIELDS],
    )
    bad_number = F.lit(False)
    for c in WHOLE_FIELDS:
        bad_number = bad_number | (F.col(c).isNull() & present(c))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("set_pk").isNull(), F.lit("null_key")),
            F.when(F.col("start_time").isNull(), F.lit("bad_start_time")),
            F.when(F.col("end_time").isNull(), F.lit("bad_end_time")),
            F.when(bad_number, F.lit("bad_number")),
            F.when(F.col("distance_miles").isNull() & present("distance_miles"), F.lit("bad_distance")),
        )
    )
    return (
        typed.select("landing_id", "record_no", "athlete_id", "file_path", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def key_collision_report(raw: DataFrame) -> DataFrame:
    """Keys that repeat inside one export, and whether the copies are identical records.

    ``identical_records`` is true for an exporter glitch (all fourteen texts
    equal, NULL equal to NULL) and false for a real collision, such as one
    exercise done twice in a workout.
    """
    key = surrogate_key("start_time", "exercise_title", "set_index")
    keyed = raw.withColumn("set_pk", key).where(F.col("set_pk").isNotNull())
    # Keys are sent and counted in binary form, half as long as text.
    keys = keyed.select("landing_id", F.unhex("set_pk").alias("key"))
    repeated = keys.groupBy("landing_id", "key").agg(F.count("*").alias("n")).where("n > 1")
    repeated = repeated.select("landing_id", F.lower(F.hex("key")).alias("set_pk"))
    repeated = few_sets(repeated, f"{new_run_root(raw.sparkSession, 'collisions')}/repeated")
    full = F.struct(*[F.col(c) for c in EXPORT_FIELDS])
    return (
        keyed.join(repeated, ["landing_id", "set_pk"], "left_semi")
        .groupBy("landing_id", "set_pk")
        .agg(
            F.first("athlete_id").alias("athlete_id"),
            F.count("*").alias("n"),
            F.min(full).eqNullSafe(F.max(full)).alias("identical_records"),
        )
        .select("landing_id", "set_pk", "athlete_id", "n", "identical_records")
    )


def parse_failure_profile(raw: DataFrame) -> DataFrame:
    """Per landing and column, values that typing turned into NULL although text was present.

    One pass: the failures are unpivoted with ``stack`` and aggregated
    partially per file before the shuffle. ``example`` is the smallest failing
    text in code point order.
    """
    checked = ["start_time", "end_time", "set_index", "weight_lbs", "reps", "distance_miles", "duration_seconds", "rpe"]
    typed = raw.select(
        "landing_id",
        *typed_columns(),
        *[F.col(c).alias(f"_raw_{c}") for c in checked],
    )
    failed = [
        F.when(F.col(c).isNull() & F.col(f"_raw_{c}").isNotNull() & (F.col(f"_raw_{c}") != ""), F.col(f"_raw_{c}"))
        for c in checked
    ]
    stack = F.expr(
        "stack({n}, {pairs}) as (column_name, text)".format(
            n=len(checked), pairs=", ".join(f"'{c}', _f_{c}" for c in checked)
        )
    )
    return (
        typed.select("landing_id", *[f.alias(f"_f_{c}") for f, c in zip(failed, checked)])
        .select("landing_id", stack)
        .where(F.col("text").isNotNull())
        .groupBy("landing_id", "column_name")
        .agg(F.count("*").alias("failures"), F.min(F.encode("text", "UTF-8")).alias("_ex"))
        .select("landing_id", "column_name", "failures", F.decode("_ex", "UTF-8").alias("example"))
    )


def session_title_conflicts(bronze: DataFrame) -> DataFrame:
    """Workout starts that appear with more than one (end time, title) pair.

    Such a workout splits into several sessions and fails the session key check.
    """
    pairs = bronze.where(F.col("start_time").isNotNull()).select("athlete_id", "start_time", "end_time", "title").distinct()
    return (
        pairs.groupBy("athlete_id", "start_time")
        .agg(F.count("*").alias("n_variants"))
        .where(F.col("n_variants") > 1)
    )


def exercise_name_normalization(raw: DataFrame) -> DataFrame:
    """Each distinct raw exercise title, its normalised form and its record count.

    Titles are counted first (a partial aggregate), so the Python
    normalisation runs once per distinct title.
    """
    counts = raw.where(F.col("exercise_title").isNotNull()).groupBy("exercise_title").agg(F.count("*").alias("n_records"))
    return counts.select("exercise_title", normalize_title("exercise_title").alias("normalized_title"), "n_records")


def late_rows_ignored(typed: DataFrame, landings: DataFrame) -> DataFrame:
    """Per export after an athlete's first: sets first seen at or before the mark so far.

    ``prior_mark`` is the latest end time in all earlier landings of the
    athlete; a late row has a key found in no earlier landing and an end time
    not after ``prior_mark``. Incremental bronze never sees these rows.

    ``landings`` lists every valid landing (``athlete_id, landing_id, dt,
    landed_at``), so that header-only exports take their place in the order.
    """
    order = Window.partitionBy("athlete_id").orderBy("dt", "landed_at", "landing_id")
    seq = landings.select("athlete_id", "landing_id", "dt", "landed_at").withColumn("seq", F.row_number().over(order))
    per_landing = typed.groupBy("landing_id").agg(F.max("end_time").alias("_max_end"))
    running = Window.partitionBy("athlete_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    marks = (
        seq.join(per_landing, "landing_id", "left")
        .withColumn("prior_mark", F.max("_max_end").over(running))
        .select("athlete_id", "landing_id", "seq", "prior_mark")
    )
    first_seen = (
        typed.where(F.col("set_pk").isNotNull())
        .join(seq.select("landing_id", "seq"), "landing_id")
        .groupBy("athlete_id", "set_pk")
        .agg(F.min("seq").alias("first_seq"))
    )
    rows = (
        typed.where(F.col("set_pk").isNotNull())
        .select("landing_id", "athlete_id", "set_pk", "end_time")
        .join(marks, ["athlete_id", "landing_id"])
        .where(F.col("seq") > 1)
        .join(first_seen, ["athlete_id", "set_pk"])
        .where((F.col("first_seq") == F.col("seq")) & (F.col("end_time") <= F.col("prior_mark")))
    )
    return (
        rows.groupBy("landing_id", "athlete_id", "prior_mark")
        .agg(F.count("*").alias("late_rows"))
        .select("landing_id", "athlete_id", "prior_mark", "late_rows")
    )


def export_diff(raw: DataFrame, landings: DataFrame) -> DataFrame:
    """Sets added, removed or changed between consecutive exports of an athlete.

    Keys that are NULL or repeated within a landing are left out. A set's
    fourteen texts are compared by their SHA-256 digest, so one shuffle of keys
    and digests lines up all copies of a set, and its texts are not moved.
    """
    order = Window.partitionBy("athlete_id").orderBy("dt", "landed_at", "landing_id")
    seq = landings.where("athlete_id IS NOT NULL").select(
        "landing_id", F.row_number().over(order).alias("seq"), F.lead("landing_id").over(order).alias("next_landing")
    )
    # JSON leaves NULL fields out and keeps empty ones, so different records have different texts.
    record = F.to_json(F.struct(*[F.col(c) for c in EXPORT_FIELDS]))
    key = surrogate_key("start_time", "exercise_title", "set_index")
    sets = raw.select("landing_id", "athlete_id", F.unhex(key).alias("key"), F.unhex(F.sha2(record, 256)).alias("digest"))
    sets = sets.where("key IS NOT NULL").join(F.broadcast(seq), "landing_id").repartition("athlete_id", "key")

    copies = Window.partitionBy("athlete_id", "key").orderBy("seq")
    before, after = F.lag("seq").over(copies), F.lead("seq").over(copies)
    alone = F.coalesce(before != F.col("seq"), F.lit(True)) & F.coalesce(after != F.col("seq"), F.lit(True))
    single = sets.withColumn("alone", alone).where("alone")
    near = single.withColumns({"before": before, "after": after, "old_digest": F.lag("digest").over(copies)})
    in_previous = F.coalesce(F.col("before") == F.col("seq") - 1, F.lit(False))
    in_next = F.coalesce(F.col("after") == F.col("seq") + 1, F.lit(False))
    change = F.when(~in_previous, F.lit("added")).when(F.col("digest") != F.col("old_digest"), F.lit("changed"))
    changes = F.array(
        F.struct("landing_id", F.when(F.col("seq") > 1, change).alias("change")),
        F.struct(F.col("next_landing").alias("landing_id"), F.when(~in_next & F.col("next_landing").isNotNull(), F.lit("removed")).alias("change")),
    )
    found = near.select("athlete_id", "key", F.explode(F.filter(changes, lambda c: c["change"].isNotNull())).alias("c"))
    return found.select("c.landing_id", F.lower(F.hex("key")).alias("set_pk"), "athlete_id", "c.change")
