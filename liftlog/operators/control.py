"""The incremental control table: seeding, current marks, the gate, the merge.

The control table is append-only: a run appends one row per athlete and the
current state is derived, so no row is ever updated in place. Marks are read
per athlete and joined to the rows they filter; the mark table has one row
per athlete, so the join is broadcast by the planner when it is small and
shuffled when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlog.config import new_run_root
from liftlog.functions.columns import parse_wall_clock
from liftlog.operators.sets import few_sets
from liftlog.schemas import CONTROL_COLUMNS, PIPELINE_NAME, SEED_MARK


def seed_mark() -> Column:
    return F.lit(SEED_MARK).cast("timestamp_ntz")


def seed_control(control: DataFrame, athletes: DataFrame, pipeline: str = PIPELINE_NAME) -> DataFrame:
    """Seed rows for athletes that have no row of ``pipeline`` (exact name).

    Returns only the rows to append; appending them twice is prevented by
    the anti-join, so seeding again adds nothing.
    """
    have = control.where(F.col("pipeline_name") == F.lit(pipeline)).select("athlete_id")
    return (
        athletes.select("athlete_id")
        .where(F.col("athlete_id").isNotNull())
        .distinct()
        .join(have, "athlete_id", "left_anti")
        .select(
            F.lit(pipeline).alias("pipeline_name"),
            F.col("athlete_id").cast("bigint").alias("athlete_id"),
            seed_mark().alias("last_watermark_ts"),
            F.lit(None).cast("timestamp_ntz").alias("last_run_ts"),
            F.lit(0).cast("bigint").alias("rows_loaded_last_run"),
        )
    )


def current_marks(control: DataFrame) -> DataFrame:
    """The current row of each (pipeline, athlete) in the appended control history.

    The current row has the greatest mark; among equal marks, the greatest run
    time (NULL lowest), then the greatest row count. A ``max`` over a struct
    in that order is a partial aggregate.
    """
    pick = F.struct("last_watermark_ts", "last_run_ts", "rows_loaded_last_run")
    return (
        control.groupBy("pipeline_name", "athlete_id")
        .agg(F.max(pick).alias("_c"))
        .select(
            "pipeline_name",
            "athlete_id",
            F.col("_c.last_watermark_ts").alias("last_watermark_ts"),
            F.col("_c.last_run_ts").alias("last_run_ts"),
            F.col("_c.rows_loaded_last_run").alias("rows_loaded_last_run"),
        )
    )


def athlete_marks(control: DataFrame, pipeline: str = PIPELINE_NAME) -> DataFrame:
    """``athlete_id, mark``: the greatest mark of the exact pipeline name per athlete."""
    return (
        control.where((F.col("pipeline_name") == F.lit(pipeline)) & F.col("athlete_id").isNotNull())
        .groupBy("athlete_id")
        .agg(F.max("last_watermark_ts").alias("mark"))
    )


def with_mark(df: DataFrame, control: DataFrame, pipeline: str = PIPELINE_NAME) -> DataFrame:
    """Attach each athlete's current mark; the seed mark when the athlete has none."""
    return df.join(athlete_marks(control, pipeline), "athlete_id", "left").withColumn(
        "mark", F.coalesce(F.col("mark"), seed_mark())
    )


def newest_landings(valid: DataFrame) -> DataFrame:
    """Each athlete's newest valid landing: greatest ``dt``, then latest ``landed_at``."""
    return (
        valid.groupBy("athlete_id")
        .agg(F.max(F.struct("dt", "landed_at", "landing_id")).alias("_n"))
        .select("athlete_id", F.col("_n.landing_id").alias("landing_id"))
    )


def new_data_gate(newest: DataFrame, records: DataFrame, control: DataFrame, pipeline: str = PIPELINE_NAME) -> DataFrame:
    """Per athlete: does its newest export hold anything past the current mark?

    ``newest`` has ``athlete_id, landing_id`` (one landing per athlete);
    ``records`` has ``landing_id`` and the raw ``end_time`` text. End times
    are read strictly: one NULL or unparseable value sets ``failed`` and
    leaves the other outputs NULL. A header-only export has nothing new.
    The whole gate is one aggregate over the newest exports' records.
    """
    # Left to its estimates, the planner takes the records for the smaller side and gathers them all on the driver.
    marked = F.broadcast(with_mark(newest, control, pipeline))
    parsed = records.select("landing_id", "end_time").join(marked, "landing_id")
    parsed = parsed.select("landing_id", "mark", parse_wall_clock("end_time").alias("t"))
    per = parsed.groupBy("landing_id").agg(
        F.count_if(F.col("t").isNull()).alias("_bad"),
        F.max("t").alias("_max"),
        F.count_if(F.col("t") > F.col("mark")).alias("_new"),
    )
    out = with_mark(newest, control, pipeline).join(per, "landing_id", "left")
    failed = F.coalesce(F.col("_bad") > 0, F.lit(False))
    return out.select(
        "athlete_id",
        "landing_id",
        F.col("mark").alias("current_mark"),
        failed.alias("failed"),
        F.when(~failed, F.col("_max")).alias("new_watermark"),
        F.when(~failed, F.coalesce(F.col("_new"), F.lit(0))).cast("bigint").alias("new_row_count"),
        F.when(~failed, F.coalesce(F.col("_max") > F.col("mark"), F.lit(False))).alias("has_new"),
    )


def rows_past_mark(typed: DataFrame, control: DataFrame, pipeline: str = PIPELINE_NAME) -> DataFrame:
    """Typed rows whose workout ended strictly after their athlete's mark.

    Equal or NULL end times are dropped; repeated rows stay.
    """
    return with_mark(typed, control, pipeline).where(F.col("end_time") > F.col("mark")).drop("mark")


def advance_rows(gate: DataFrame, run_ts: Column, pipeline: str = PIPELINE_NAME) -> DataFrame:
    """Control rows to append after a successful run: one per athlete with something new.

    The count is the gate's, not the number of rows merged. The gate only
    passes marks later than the current one, so the mark never decreases.
    """
    return gate.where(~F.col("failed") & F.col("has_new")).select(
        F.lit(pipeline).alias("pipeline_name"),
        F.col("athlete_id").cast("bigint").alias("athlete_id"),
        F.col("new_watermark").alias("last_watermark_ts"),
        run_ts.cast("timestamp_ntz").alias("last_run_ts"),
        F.col("new_row_count").cast("bigint").alias("rows_loaded_last_run"),
    ).select(*CONTROL_COLUMNS)


def merge_upsert(target: DataFrame, source: DataFrame, key: str = "set_pk", entity: str = "athlete_id") -> DataFrame:
    """Merge ``source`` into ``target`` by (entity, key): replace matches, insert the rest, never delete.

    Source rows with a NULL key are inserted; repeated unmatched source rows
    are all inserted. An entity whose source has two rows matching one
    target row keeps its target rows unchanged. The keys that both sides hold are
    found from the key columns and stored first, so that whole target rows are
    shuffled only if too many of them are replaced. The key columns themselves are
    shuffled, since the target's may not fit in one task.
    """
    matches = source.where(F.col(key).isNotNull()).groupBy(entity, key).agg(F.count("*").alias("n"))
    matches = matches.join(target.select(entity, key).hint("merge"), [entity, key], "left_semi")
    matches = matches.withColumn("fails", F.max(F.col("n") > 1).over(Window.partitionBy(entity)))
    matches = few_sets(matches, f"{new_run_root(target.sparkSession, 'merge')}/matches")
    ok_source = source.join(matches.where("fails").select(entity), entity, "left_anti")
    kept = target.join(matches.where("NOT fails").select(entity, key), [entity, key], "left_anti")
    return kept.unionByName(ok_source.select(*target.columns))
