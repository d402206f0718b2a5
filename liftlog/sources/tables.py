"""Stored layer tables on Parquet: reading, staging, and publishing that survives a stop.

Overwriting a path that the same query reads deletes the input before it is
read, so every replace is written to a staging folder first and published
from there. Bronze is partitioned by the month of ``start_time``, gold by
month and by groups of athletes; a publication replaces only the partitions
it names. Before the first table is touched, the publication is recorded in a
journal. If a run stops half-way, the next one publishes the staged copy again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftlog.config import shuffles_deleted
from liftlog.functions.columns import month_start
from liftlog.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, CONTROL_SCHEMA, FILE_INDEX_SCHEMA, GOLD_SCHEMAS, RAW_SCHEMA

# Partition columns of stored tables; not part of their rows.
BRONZE_PARTITION = "start_month"
ATHLETE_GROUP = "athlete_group"

# Most of a stored set is its key, 32 hexadecimal digits, which the default codec does not shrink.
COMPRESSION = "zstd"

_JOURNAL_SCHEMA = "run_id string, table_name string, mode string, recorded_at timestamp"


class Warehouse:
    """Paths of one deployment's layers under a shared root folder.

    Gold is split into ``athlete_groups`` folders by a hash of the athlete, so that
    a change for few athletes rewrites few files. Large deployments take more; the
    number has to stay the same until gold is built anew.
    """

    def __init__(self, spark: SparkSession, root: str, athlete_groups: int = 1):
        self.spark = spark
        self.root = root.rstrip("/")
        self.athlete_groups = athlete_groups

    @property
    def raw(self) -> str:
        return f"{self.root}/raw/exports"

    @property
    def file_index(self) -> str:
        return f"{self.root}/raw/file_index"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/sets"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    @property
    def control(self) -> str:
        return f"{self.root}/control/pipeline_marks"

    @property
    def journal(self) -> str:
        return f"{self.root}/control/publications"

    @property
    def quality(self) -> str:
        return f"{self.root}/quality/check_failures"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quality/quarantine"

    @property
    def removed_sets(self) -> str:
        return f"{self.root}/quality/removed_sets"

    @property
    def set_aside(self) -> str:
        return f"{self.root}/quality/set_aside"

    def staging(self, run_id: str, name: str) -> str:
        return f"{self.root}/_staging/{run_id}/{name}"

    def new_run_id(self) -> str:
        return uuid.uuid4().hex


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a stored table; a table not written yet reads as empty with ``schema``."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("append").option("compression", COMPRESSION)
    if partition_by:
        w = w.partitionBy(*partition_by)
    with shuffles_deleted(df.sparkSession):
        w.parquet(path)


def stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a staging path and return it read back (lineage cut)."""
    w = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        w = w.partitionBy(*partition_by)
    with shuffles_deleted(df.sparkSession):
        w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(staged: DataFrame, path: str, partition_by: list[str], dynamic: bool = False) -> None:
    """Replace ``path`` with a staged table; with ``dynamic`` only the partitions present."""
    writer = staged.write.mode("overwrite").option("compression", COMPRESSION).partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with shuffles_deleted(staged.sparkSession):
        writer.parquet(path)


def read_raw(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_or_empty(spark, wh.raw, RAW_SCHEMA)


def read_file_index(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_or_empty(spark, wh.file_index, FILE_INDEX_SCHEMA)


def read_control(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_or_empty(spark, wh.control, CONTROL_SCHEMA)


def _partitions(name: str, groups: int = 1) -> dict[str, Column]:
    """The partition columns of a stored table and how they follow from its rows."""
    group = F.pmod(F.xxhash64("athlete_id"), F.lit(groups)).cast("bigint")
    return {
        "bronze": {BRONZE_PARTITION: month_start("start_time")},
        "session_volume": {ATHLETE_GROUP: group, BRONZE_PARTITION: month_start("session_start_time")},
        "weekly_totals": {ATHLETE_GROUP: group, BRONZE_PARTITION: month_start("week_start")},
        "personal_records": {ATHLETE_GROUP: group},
    }[name]


def partition_columns(name: str) -> list[str]:
    return list(_partitions(name))


def with_partitions(df: DataFrame, wh: Warehouse, name: str) -> DataFrame:
    """Rows of the table ``name`` with their partition columns."""
    return df.withColumns(_partitions(name, wh.athlete_groups))


def _stored_schema(name: str) -> T.StructType:
    types = {BRONZE_PARTITION: T.DateType(), ATHLETE_GROUP: T.LongType()}
    own = BRONZE_SCHEMA if name == "bronze" else GOLD_SCHEMAS[name]
    return T.StructType([*own.fields, *(T.StructField(c, types[c]) for c in partition_columns(name))])


def _path(wh: Warehouse, name: str) -> str:
    return wh.bronze if name == "bronze" else wh.gold(name)


def read_stored(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """Bronze or a gold table with its partition columns, without the marks of emptied partitions."""
    return read_or_empty(spark, _path(wh, name), _stored_schema(name)).where("athlete_id IS NOT NULL")


def read_bronze(spark: SparkSession, wh: Warehouse, with_partition: bool = False) -> DataFrame:
    df = read_stored(spark, wh, "bronze")
    return df if with_partition else df.select(*BRONZE_COLUMNS)


def read_gold(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    return read_stored(spark, wh, name).drop(*partition_columns(name))


def same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """A join condition under which NULL equals NULL."""
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in columns])


def among(column: str, values: list) -> Column:
    """Whether the column has one of these few values; a NULL among them matches NULL."""
    known = F.coalesce(F.col(column).isin([v for v in values if v is not None]), F.lit(False))
    return known | F.col(column).isNull() if None in values else known


def in_partitions(df: DataFrame, parts: DataFrame) -> DataFrame:
    """Rows of a stored table in the partitions listed in ``parts`` (all of its partition columns).

    Months are few, so they reach the scan as a filter and other months' files are not read.
    """
    columns = parts.columns
    if BRONZE_PARTITION in columns:
        df = df.where(among(BRONZE_PARTITION, [r[0] for r in parts.select(BRONZE_PARTITION).distinct().collect()]))
    return df.join(parts, same(df, parts, columns), "left_semi")


def clustered(df: DataFrame, partition: str | list[str], *within: str) -> DataFrame:
    """Lay rows out for a write partitioned by ``partition``.

    Rebalancing brings the rows of a folder together and lets the planner size
    the tasks by their data: small folders share a task, and a heavy one (every
    weekly export landing on the same Sunday) is split.
    """
    columns = [partition] if isinstance(partition, str) else partition
    return df.hint("rebalance", *columns).sortWithinPartitions(*columns, "athlete_id", *within)


class Publication:
    """Tables staged by one run, published together.

    Tables are added with their new rows, then :meth:`commit` records them in the
    journal and replaces them one after the other. From the record on, the
    publication is completed even if the run stops; before it, nothing changes.
    """

    def __init__(self, spark: SparkSession, wh: Warehouse, run_id: str):
        self.spark, self.wh, self.run_id = spark, wh, run_id
        self.tables: list[tuple[str, str]] = []

    def _staged(self, name: str) -> str:
        return self.wh.staging(self.run_id, f"publish/{name}")

    def replace_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Stage all rows of a table; return them read back."""
        return self._add(name, "table", with_partitions(rows, self.wh, name))

    def replace_partitions(self, name: str, rows: DataFrame, parts: DataFrame) -> DataFrame:
        """Stage the rows of the partitions ``parts``; return them read back.

        A partition left without rows gets one row without an athlete, since
        overwriting replaces only partitions that are written. Reads skip it.
        """
        staged = self._add(name, "partitions", with_partitions(rows, self.wh, name))
        columns = partition_columns(name)
        held = staged.select(*columns).distinct()
        emptied = parts.join(held, same(parts, held, columns), "left_anti").distinct()
        fields = _stored_schema(name).fields
        marks = emptied.select(*[F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
        if not marks.isEmpty():
            append(marks, self._staged(name), columns)
            staged = self.staged_rows(name)
        return staged

    def append(self, name: str, rows: DataFrame) -> None:
        """Stage rows to be added to the table ``control``, ``removed_sets`` or ``set_aside``."""
        stage(rows, self._staged(name))
        self.tables.append((name, "append"))

    def _add(self, name: str, mode: str, rows: DataFrame) -> DataFrame:
        columns = partition_columns(name)
        within = ["start_time"] if name == "bronze" else []
        rows = clustered(rows.select(*_stored_schema(name).names), columns, *within)
        stage(rows, self._staged(name), columns)
        self.tables.append((name, mode))
        return self.staged_rows(name)

    def staged_rows(self, name: str) -> DataFrame:
        return self.spark.read.schema(_stored_schema(name)).parquet(self._staged(name)).where("athlete_id IS NOT NULL")

    def record(self) -> None:
        rows = [(self.run_id, name, mode) for name, mode in self.tables]
        journal = self.spark.createDataFrame(rows, "run_id string, table_name string, mode string")
        append(journal.withColumn("recorded_at", F.current_timestamp()).coalesce(1), self.wh.journal)

    def publish(self, name: str, mode: str) -> None:
        """Replace or extend one table; doing it again changes nothing."""
        if mode == "append":
            path = {"control": self.wh.control, "removed_sets": self.wh.removed_sets, "set_aside": self.wh.set_aside}[name]
            rows = self.spark.read.parquet(self._staged(name))
            done = read_or_empty(self.spark, path, rows.schema)
            append(rows.join(done, same(rows, done, rows.columns), "left_anti"), path)
            return
        rows = self.spark.read.schema(_stored_schema(name)).parquet(self._staged(name))
        columns = partition_columns(name)
        # Staged files each lie in one partition already, so they are copied without a shuffle.
        publish(rows.sortWithinPartitions(*columns, "athlete_id"), _path(self.wh, name), columns, dynamic=mode == "partitions")

    def finish(self) -> None:
        done = self.spark.createDataFrame([(self.run_id, None, "done")], "run_id string, table_name string, mode string")
        append(done.withColumn("recorded_at", F.current_timestamp()), self.wh.journal)

    def commit(self, on_table=lambda name: None) -> None:
        self.record()
        for name, mode in self.tables:
            self.publish(name, mode)
            on_table(name)
        self.finish()


def complete_publications(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Publish again what earlier runs recorded but did not finish, oldest first; return their run ids.

    One run writes to a warehouse at a time, so an open record is that of a stopped run.
    """
    journal = read_or_empty(spark, wh.journal, _JOURNAL_SCHEMA)
    finished = journal.where("mode = 'done'").select("run_id")
    open_runs = journal.join(finished, "run_id", "left_anti").groupBy("run_id")
    rows = open_runs.agg(F.min("recorded_at").alias("at"), F.collect_set("table_name").alias("names"), F.map_from_entries(F.collect_set(F.struct("table_name", "mode"))).alias("modes"))
    runs = rows.orderBy("at").collect()
    for run in runs:
        publication = Publication(spark, wh, run.run_id)
        for name in sorted(run.names, key=lambda n: n == "control"):
            publication.publish(name, run.modes[name])
        publication.finish()
    return [run.run_id for run in runs]
