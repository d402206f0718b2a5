"""Intermediate tables in the shared folder, which cut lineage and outlive lost executors."""

from __future__ import annotations

import functools
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftlog.config import new_run_root, shuffles_deleted

# Folders written since the innermost running ``tidied`` operator began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under ``spark.checkpoint.dir`` and read it back."""
    path = new_run_root(df.sparkSession, name)
    if (written := _written.get()) is not None:
        written.append(path)
    with shuffles_deleted(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def tidied(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``operator`` save its result, then delete the tables that it saved on the way.

    Only the result stays in the shared folder. Inside another such operator it
    counts as one of the tables saved on the way.
    """

    @functools.wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        written: list[str] = []
        outer = _written.set(written)
        try:
            result = operator(*args, **kwargs)
            _written.reset(outer)
            result = saved(result, operator.__name__.replace("_", "-"))
        except BaseException:
            if _written.get() is written:
                _written.reset(outer)
            raise
        for path in written:
            _delete(result.sparkSession, path)
        return result

    return run


def running_starts(counts: DataFrame, part: str, count: str) -> DataFrame:
    """``start``: the sum of ``count`` over all smaller parts; for tables with a row a part, not a row a record."""
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("start", F.coalesce(F.sum(count).over(before), F.lit(0)))


def numbered(df: DataFrame, *order) -> DataFrame:
    """The rows with their ``position`` from 0 in this order, found without bringing them into one task.

    A sort deals ranges of rows to tasks in turn; a row's position is the number
    of rows in the tasks before it and its place in its own.
    """
    placed = saved(df.orderBy(*order).withColumn("position", F.monotonically_increasing_id()), "ordered")
    placed = placed.withColumn("task", F.shiftright("position", 33))
    starts = running_starts(placed.groupBy("task").agg(F.count("*").alias("n")), "task", "n")
    place = F.col("position").bitwiseAND((1 << 33) - 1)
    return placed.join(starts, "task").withColumn("position", F.col("start") + place).drop("task", "start", "n")
