"""Gold tables and the analytics built on bronze and on the session table.

Every grouping here is a plain ``groupBy`` with partial aggregation before the
shuffle. Windows are partitioned by athlete only over per-workout or per-week
rows, whose number per athlete is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlog.functions.columns import month_start, normalize_title, set_volume, week_start
from liftlog.schemas import PERSONAL_RECORDS_COLUMNS, SESSION_VOLUME_COLUMNS, WEEKLY_TOTALS_COLUMNS, WHOLE


def session_volume(bronze: DataFrame) -> DataFrame:
    """Per athlete and workout (start, end, title): sets, volume, reps, cardio time and distance.

    NULLs group together and titles compare exactly. A sum with no non-NULL
    input is NULL, not 0; any set with a duration counts as cardio time.
    """
    return (
        bronze.groupBy(
            "athlete_id",
            F.col("start_time").alias("session_start_time"),
            F.col("end_time").alias("session_end_time"),
            "title",
        )
        .agg(
            F.count("*").alias("total_sets"),
            F.sum(set_volume()).cast(WHOLE).alias("total_volume_lbs"),
            F.sum("reps").cast(WHOLE).alias("total_reps"),
            F.sum("duration_seconds").cast(WHOLE).alias("total_cardio_duration_seconds"),
            F.sum("distance_miles").alias("total_cardio_distance_miles"),
        )
        .select(*SESSION_VOLUME_COLUMNS)
    )


def weekly_totals(sessions: DataFrame) -> DataFrame:
    """Sessions rolled up by the Monday-starting week they began in, per athlete.

    A workout crossing into Monday stays in its start week; a NULL start gives
    a NULL week. Weeks without a workout have no row.
    """
    return (
        sessions.groupBy("athlete_id", week_start("session_start_time").alias("week_start"))
        .agg(
            F.count("*").alias("num_workouts"),
            F.sum("total_volume_lbs").cast(WHOLE).alias("total_volume_lbs"),
            F.sum("total_sets").cast("bigint").alias("total_sets"),
            F.sum("total_cardio_duration_seconds").cast(WHOLE).alias("total_cardio_duration_seconds"),
            F.sum("total_cardio_distance_miles").alias("total_cardio_distance_miles"),
        )
        .select(*WEEKLY_TOTALS_COLUMNS)
    )


def weekly_totals_ordered(weekly: DataFrame) -> DataFrame:
    """Weekly totals sorted by athlete, then week with the NULL week last."""
    return weekly.orderBy(F.asc("athlete_id"), F.asc_nulls_last("week_start"))


def personal_records(bronze: DataFrame) -> DataFrame:
    """Per athlete and exercise, the heaviest set, with its reps and first end time.

    Ties go to the earliest end time (NULL last), then the most reps (NULL
    last), then the smallest key (NULL last). The choice is a ``min`` over a
    struct that encodes that order, so it is a partial aggregate: a popular
    exercise is reduced on each partition before the shuffle and cannot skew
    one task.
    """
    pick = F.struct(
        (-F.col("weight_lbs")).alias("w"),
        F.col("end_time").isNull().alias("e0"),
        F.col("end_time").alias("e"),
        F.col("reps").isNull().alias("r0"),
        (-F.col("reps")).alias("r"),
        F.col("set_pk").isNull().alias("k0"),
        F.col("set_pk").alias("k"),
        F.col("weight_lbs").alias("weight_lbs"),
        F.col("reps").alias("reps"),
        F.col("end_time").alias("end_time"),
    )
    return (
        bronze.where(F.col("weight_lbs").isNotNull())
        .groupBy("athlete_id", "exercise_title")
        .agg(F.min(pick).alias("_pr"))
        .select(
            "athlete_id",
            "exercise_title",
            F.col("_pr.weight_lbs").alias("pr_weight_lbs"),
            F.col("_pr.reps").alias("pr_reps"),
            F.col("_pr.end_time").alias("achieved_at"),
        )
        .select(*PERSONAL_RECORDS_COLUMNS)
    )


def pr_history(bronze: DataFrame) -> DataFrame:
    """Every workout that raised an athlete's heaviest weight so far on an exercise.

    Sets are first reduced to the heaviest weight per workout end time; the
    running best over earlier workouts then decides which ones set a record.
    """
    best = (
        bronze.where(F.col("weight_lbs").isNotNull() & F.col("end_time").isNotNull())
        .groupBy("athlete_id", "exercise_title", "end_time")
        .agg(F.max("weight_lbs").alias("weight_lbs"))
    )
    earlier = (
        Window.partitionBy("athlete_id", "exercise_title")
        .orderBy("end_time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        best.withColumn("previous_best", F.max("weight_lbs").over(earlier))
        .where(F.col("previous_best").isNull() | (F.col("weight_lbs") > F.col("previous_best")))
        .select("athlete_id", "exercise_title", "end_time", "weight_lbs", "previous_best")
    )


def training_streaks(weekly: DataFrame) -> DataFrame:
    """Per athlete, the longest run of consecutive weeks with a workout, and the current run.

    Gaps and islands: a week's number minus its rank is constant along a run
    of consecutive weeks.
    """
    weeks = weekly.where(F.col("week_start").isNotNull()).select("athlete_id", "week_start").distinct()
    week_no = F.floor(F.datediff(F.col("week_start").cast("date"), F.lit("1970-01-05").cast("date")) / 7)
    ranked = weeks.withColumn(
        "_run", week_no - F.row_number().over(Window.partitionBy("athlete_id").orderBy("week_start"))
    )
    runs = ranked.groupBy("athlete_id", "_run").agg(
        F.count("*").alias("length"), F.min("week_start").alias("start"), F.max("week_start").alias("end")
    )
    return runs.groupBy("athlete_id").agg(
        F.max("length").alias("longest_streak"),
        F.min(F.struct((-F.col("length")).alias("l"), F.col("start").alias("s")))["s"].alias("streak_start"),
        F.max(F.struct(F.col("end").alias("e"), F.col("length").alias("l")))["l"].alias("current_streak"),
    )


def session_gaps(sessions: DataFrame) -> DataFrame:
    """Per athlete workout, whole minutes since the previous workout ended (negative on overlap)."""
    order = Window.partitionBy("athlete_id").orderBy("session_start_time", "session_end_time", "title")
    return (
        sessions.where(F.col("session_start_time").isNotNull())
        .select("athlete_id", "session_start_time", "session_end_time", "title")
        .withColumn("_prev_end", F.lag("session_end_time").over(order))
        .select(
            "athlete_id",
            "session_start_time",
            "session_end_time",
            "title",
            F.timestamp_diff("MINUTE", F.col("_prev_end"), F.col("session_start_time")).cast("bigint").alias("gap_minutes"),
        )
    )


def monthly_exercise_volume(bronze: DataFrame) -> DataFrame:
    """Per athlete, exercise and month of the workout start: sets and lifted volume."""
    return (
        bronze.where(F.col("start_time").isNotNull())
        .groupBy("athlete_id", "exercise_title", month_start("start_time").alias("month"))
        .agg(F.count("*").alias("n_sets"), F.sum(set_volume()).cast(WHOLE).alias("volume_lbs"))
    )


def title_mapping(titles: DataFrame) -> DataFrame:
    """Distinct ``exercise_title`` values with their normalised form."""
    return titles.select("exercise_title").distinct().select(
        "exercise_title", normalize_title("exercise_title").alias("normalized_title")
    )


def exercise_popularity(bronze: DataFrame) -> DataFrame:
    """Per normalised exercise: distinct athletes and bronze sets.

    Sets are counted per (raw title, athlete) first, so the normalisation and
    the distinct count run on that small aggregate.
    """
    per_title = (
        bronze.where(F.col("exercise_title").isNotNull())
        .groupBy("exercise_title", "athlete_id")
        .agg(F.count("*").alias("n"))
    )
    mapped = per_title.join(title_mapping(per_title), "exercise_title")
    per_athlete = mapped.groupBy("normalized_title", "athlete_id").agg(F.sum("n").alias("n"))
    return per_athlete.groupBy("normalized_title").agg(
        F.count("*").alias("n_athletes"), F.sum("n").cast("bigint").alias("n_sets")
    )


def set_type_mix(bronze: DataFrame) -> DataFrame:
    """Per athlete and week of the workout start, sets of each set type (NULL is a type)."""
    return bronze.groupBy("athlete_id", week_start("start_time").alias("week_start"), "set_type").agg(
        F.count("*").alias("n_sets")
    )


def effort_by_exercise(bronze: DataFrame) -> DataFrame:
    """Per athlete and exercise: sets with a rated effort and their mean effort."""
    return (
        bronze.where(F.col("rpe").isNotNull())
        .groupBy("athlete_id", "exercise_title")
        .agg(F.count("*").alias("rated_sets"), F.avg(F.col("rpe").cast("double")).alias("avg_rpe"))
    )


def cardio_pace(sessions: DataFrame) -> DataFrame:
    """Per workout with cardio distance and time: pace in seconds per mile."""
    return sessions.where(
        (F.col("total_cardio_distance_miles") > 0) & F.col("total_cardio_duration_seconds").isNotNull()
    ).select(
        "athlete_id",
        "session_start_time",
        "session_end_time",
        "title",
        (F.col("total_cardio_duration_seconds").cast("double") / F.col("total_cardio_distance_miles")).alias(
            "pace_seconds_per_mile"
        ),
    )


def superset_summary(bronze: DataFrame) -> DataFrame:
    """Per workout superset group: its distinct exercises (sorted) and its set count."""
    return (
        bronze.where(F.col("superset_id").isNotNull())
        .groupBy("athlete_id", "start_time", "superset_id")
        .agg(F.array_sort(F.collect_set("exercise_title")).alias("exercises"), F.count("*").alias("n_sets"))
    )


def workout_duration_stats(sessions: DataFrame) -> DataFrame:
    """Per athlete: workouts and their shortest, median and longest duration in minutes."""
    minutes = F.timestamp_diff("MINUTE", F.col("session_start_time"), F.col("session_end_time")).cast("bigint")
    return (
        sessions.where(F.col("session_start_time").isNotNull() & F.col("session_end_time").isNotNull())
        .select("athlete_id", minutes.alias("m"))
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("n_workouts"),
            F.min("m").alias("min_minutes"),
            F.median("m").cast("double").alias("median_minutes"),
            F.max("m").alias("max_minutes"),
        )
    )


def monthly_volume_leaders(bronze: DataFrame, top: int = 100) -> DataFrame:
    """Per month of the workout start, the ``top`` athletes by lifted volume.

    Ties go to the smaller athlete id. The ``row_number() <= top`` filter lets
    Spark keep only the top rows of each month on every partition before the
    shuffle, so a month's window never holds all of its athletes.
    """
    volume = (
        bronze.where(F.col("start_time").isNotNull())
        .groupBy(month_start("start_time").alias("month"), "athlete_id")
        .agg(F.sum(set_volume()).cast(WHOLE).alias("volume_lbs"))
        .where(F.col("volume_lbs").isNotNull())
    )
    order = Window.partitionBy("month").orderBy(F.desc("volume_lbs"), F.asc("athlete_id"))
    return (
        volume.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("month", F.col("rank").cast("int").alias("rank"), "athlete_id", "volume_lbs")
    )


def strength_standing(records: DataFrame) -> DataFrame:
    """Per athlete and normalised exercise, how many athletes have a heavier record, counted from 1.

    Athletes are counted per record weight first. Weights are few, so the running
    sum over them is small however many athletes do an exercise.
    """
    known = records.where(F.col("exercise_title").isNotNull())
    best = known.join(title_mapping(known), "exercise_title").groupBy("athlete_id", "normalized_title").agg(F.max("pr_weight_lbs").alias("pr_weight_lbs"))
    heavier = Window.partitionBy("normalized_title").orderBy(F.desc("pr_weight_lbs")).rowsBetween(Window.unboundedPreceding, -1)
    per_weight = best.groupBy("normalized_title", "pr_weight_lbs").agg(F.count("*").alias("n"))
    ranks = per_weight.select(
        "normalized_title",
        "pr_weight_lbs",
        (F.coalesce(F.sum("n").over(heavier), F.lit(0)) + 1).alias("standing"),
        F.sum("n").over(Window.partitionBy("normalized_title")).alias("n_athletes"),
    )
    return best.join(ranks, ["normalized_title", "pr_weight_lbs"]).select("athlete_id", "normalized_title", "pr_weight_lbs", "standing", "n_athletes")


def training_load(sessions: DataFrame) -> DataFrame:
    """Per athlete and training day, the volume of the last 7 and 28 calendar days, and the ratio of their weekly means.

    Days without a workout add nothing but count as days. The ratio is NULL when
    nothing was lifted in 28 days.
    """
    lifted = sessions.where("session_start_time IS NOT NULL AND total_volume_lbs IS NOT NULL")
    days = lifted.groupBy("athlete_id", F.col("session_start_time").cast("date").alias("day")).agg(F.sum("total_volume_lbs").alias("volume"))
    by_day = Window.partitionBy("athlete_id").orderBy(F.unix_date("day"))
    volume = lambda n: F.sum("volume").over(by_day.rangeBetween(1 - n, 0)).cast(WHOLE)
    loads = days.select("athlete_id", "day", volume(7).alias("volume_7d"), volume(28).alias("volume_28d"))
    ratio = F.col("volume_7d").cast("double") / (F.nullif(F.col("volume_28d"), F.lit(0)).cast("double") / 4)
    return loads.withColumn("load_ratio", ratio)
