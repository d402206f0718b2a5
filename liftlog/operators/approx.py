"""Approximate aggregates: sketches that keep one pass and bounded state per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.functions.columns import week_start


def approx_weekly_active_athletes(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per week of the workout start, a HyperLogLog++ estimate of distinct athletes."""
    return (
        bronze.select(week_start("start_time").alias("week_start"), "athlete_id")
        .where(F.col("week_start").isNotNull())
        .groupBy("week_start")
        .agg(F.greatest(F.approx_count_distinct("athlete_id", rsd), F.lit(1)).cast("bigint").alias("active_athletes"))
    )


def approx_session_volume_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per week, approximate median and 90th percentile of workout volume.

    ``percentile_approx`` keeps a bounded summary per week; its rank error is
    at most ``1 / accuracy`` of the week's count. The count itself is exact.
    """
    q = F.percentile_approx(F.col("total_volume_lbs").cast("double"), [0.5, 0.9], accuracy)
    return (
        sessions.where(F.col("total_volume_lbs").isNotNull() & F.col("session_start_time").isNotNull())
        .groupBy(week_start("session_start_time").alias("week_start"))
        .agg(F.count("*").alias("n_sessions"), q.alias("_q"))
        .select("week_start", "n_sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_top_exercises(bronze: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` exercise titles with the most sets.

    Counts are exact: a partial count per title runs on every partition, so a
    single pass moves one row per title and partition, and the top ``k`` is
    taken without a global sort. Exact counts meet any error bound asked of
    an estimate.
    """
    return (
        bronze.where(F.col("exercise_title").isNotNull())
        .groupBy("exercise_title")
        .agg(F.count("*").alias("est_sets"))
        .orderBy(F.desc("est_sets"), F.asc("exercise_title"))
        .limit(k)
    )
