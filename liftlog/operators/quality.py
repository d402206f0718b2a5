"""Data-quality checks, run per athlete on every build.

A check returns its violations; an empty result passes. ``quality_report``
runs the ten table checks in one union of partial aggregates, and any row
fails that athlete's run before the mark moves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# (table, column) pairs checked for unique and not NULL, per athlete.
BRONZE_CHECKS = [("bronze", "set_pk", ("unique", "not_null")), ("bronze", "start_time", ("not_null",)), ("bronze", "end_time", ("not_null",))]
GOLD_CHECKS = [
    ("session_volume", "session_start_time", ("unique", "not_null")),
    ("personal_records", "exercise_title", ("unique", "not_null")),
    ("weekly_totals", "week_start", ("unique", "not_null")),
]


def check_unique(df: DataFrame, column: str, entity: str = "athlete_id") -> DataFrame:
    """Non-NULL values occurring more than once per entity, with their row count ``n``.

    Texts of hexadecimal digits, as set keys are, are sent and counted in binary
    form, half as long.
    """
    rows = df.where(F.col(column).isNotNull())
    value = {column: F.col(column)}
    if isinstance(df.schema[column].dataType, T.StringType):
        digits = F.lower(F.hex(F.unhex(column))).eqNullSafe(F.col(column))
        value = {"packed": F.when(digits, F.unhex(column)), "plain": F.when(~digits, F.col(column))}
    counts = rows.select(entity, *[v.alias(c) for c, v in value.items()]).groupBy(entity, *value).agg(F.count("*").alias("n")).where("n > 1")
    text = F.col(column) if column in value else F.coalesce("plain", F.lower(F.hex("packed")))
    return counts.select(entity, text.alias(column), "n")


def check_not_null(df: DataFrame, columns: list[str], entity: str = "athlete_id") -> DataFrame:
    """Per entity and column, the number of NULL rows, where above zero. One pass for all columns."""
    counts = df.groupBy(entity).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = F.expr(
        "stack({n}, {pairs}) as (column_name, failures)".format(
            n=len(columns), pairs=", ".join(f"'{c}', `{c}`" for c in columns)
        )
    )
    return counts.select(entity, stack).where(F.col("failures") > 0)


def _unique_failures(df: DataFrame, table: str, column: str, entity: str) -> DataFrame:
    return (
        check_unique(df, column, entity)
        .groupBy(entity)
        .agg(F.count("*").alias("failures"))
        .select(entity, F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit("unique").alias("check_name"), "failures")
    )


def _not_null_failures(df: DataFrame, table: str, columns: list[str], entity: str) -> DataFrame:
    return check_not_null(df, columns, entity).select(
        entity, F.lit(table).alias("table_name"), "column_name", F.lit("not_null").alias("check_name"), "failures"
    )


def run_checks(tables: dict[str, DataFrame], checks: list[tuple[str, str, tuple[str, ...]]], entity: str = "athlete_id") -> DataFrame:
    """Run ``checks`` over ``tables``; one row per (entity, table, column, check) that fails.

    ``unique`` counts distinct non-NULL values occurring more than once;
    ``not_null`` counts NULL rows.
    """
    parts = []
    for table in dict.fromkeys(t for t, _, _ in checks):
        df = tables[table]
        not_null = [c for t, c, kinds in checks if t == table and "not_null" in kinds]
        if not_null:
            parts.append(_not_null_failures(df, table, not_null, entity))
        for t, c, kinds in checks:
            if t == table and "unique" in kinds:
                parts.append(_unique_failures(df, table, c, entity))
    return reduce(DataFrame.unionByName, parts).withColumn("failures", F.col("failures").cast("bigint"))


def quality_report(bronze: DataFrame, sessions: DataFrame, records: DataFrame, weekly: DataFrame, entity: str = "athlete_id") -> DataFrame:
    """The ten table checks of bronze and gold, per athlete; failing ones only."""
    tables = {"bronze": bronze, "session_volume": sessions, "personal_records": records, "weekly_totals": weekly}
    return run_checks(tables, BRONZE_CHECKS + GOLD_CHECKS, entity)


def failed_entities(report: DataFrame, entity: str = "athlete_id") -> DataFrame:
    """Entities with at least one failing check."""
    return report.select(entity).distinct()
