"""The landing area: which files are exports, which must be rejected, and loading them.

The landing area is described by an inventory DataFrame with one row per file
version (``landing_id, file_path, athlete_id, dt, landed_at, file_size,
header``) and, for table-shaped landings, a records DataFrame with one row per
CSV record (``landing_id, record_no, n_fields`` and the fourteen texts).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftlog.schemas import EXPECTED_HEADER, EXPORT_FIELDS, EXPORT_TEXT_SCHEMA

# A valid export is an ``export.csv`` inside a ``dt=`` folder. The whole path must match.
EXPORT_PATH_PATTERN = ".*dt=.*/export[.]csv"

# Number of fields a well-formed record has.
EXPORT_FIELD_COUNT = len(EXPORT_FIELDS)


def is_valid_export(path: Column, pattern: str = EXPORT_PATH_PATTERN) -> Column:
    """True when the whole path matches ``pattern`` (case-sensitive)."""
    return F.coalesce(path.rlike(f"^(?:{pattern})$"), F.lit(False))


def valid_exports(landed_files: DataFrame, pattern: str = EXPORT_PATH_PATTERN) -> DataFrame:
    """Valid dated export landings, with ``is_current`` (not replaced since at its path).

    Stray files (other names, no ``dt=`` folder, partial copies, notes) and
    landings without a ``dt`` are dropped before anything else reads them.
    """
    valid = landed_files.where(is_valid_export(F.col("file_path"), pattern) & F.col("dt").isNotNull())
    newest = Window.partitionBy("file_path")
    return valid.withColumn("is_current", F.col("landed_at") >= F.max("landed_at").over(newest))


def list_landed_files(landed_files: DataFrame, pattern: str = EXPORT_PATH_PATTERN) -> DataFrame:
    """One row per valid export landing."""
    return valid_exports(landed_files, pattern).select(
        "landing_id", "athlete_id", "file_path", "dt", "landed_at", "file_size", "is_current"
    )


def ragged_files(valid: DataFrame, records: DataFrame) -> DataFrame:
    """Valid landings holding a record whose field count is not fourteen.

    Such a file is rejected whole. The filter on ``n_fields`` is pushed to the
    scan and the aggregate is partial, so only one row per bad file moves.
    """
    bad = (
        records.where(F.col("n_fields") != EXPORT_FIELD_COUNT)
        .groupBy("landing_id")
        .agg(F.count("*").alias("bad_records"), F.min("record_no").alias("first_bad_record"))
    )
    return bad.join(valid.select("landing_id", "athlete_id"), "landing_id").select(
        "landing_id", "athlete_id", "bad_records", "first_bad_record"
    )


def header_mismatch_files(valid: DataFrame) -> DataFrame:
    """Valid landings whose header is not the expected fourteen names in order.

    ``kind`` is ``bom`` (only a leading U+FEFF differs), ``reordered`` (the
    same names in another order) or ``other``.
    """
    expected = F.lit(EXPECTED_HEADER)
    names = F.array_sort(F.split(F.col("header"), ",", -1))
    expected_names = F.array_sort(F.split(expected, ",", -1))
    kind = (
        F.when(F.regexp_replace("header", "^\ufeff", "") == expected, F.lit("bom"))
        .when(names == expected_names, F.lit("reordered"))
        .otherwise(F.lit("other"))
    )
    return (
        valid.where(F.col("header") != expected)
        .select("landing_id", "athlete_id", kind.alias("kind"))
    )


def landing_inventory(landed_files: DataFrame, pattern: str = EXPORT_PATH_PATTERN) -> DataFrame:
    """Per athlete: valid export landings, re-landed valid paths, strays, latest export date."""
    valid = is_valid_export(F.col("file_path"), pattern) & F.col("dt").isNotNull()
    per_path = landed_files.groupBy("athlete_id", "file_path").agg(
        F.count_if(valid).alias("n_valid"), F.count_if(~valid).alias("n_stray"), F.max(F.when(valid, F.col("dt"))).alias("dt")
    )
    return per_path.groupBy("athlete_id").agg(
        F.sum("n_valid").cast("bigint").alias("valid_landings"),
        F.count_if(F.col("n_valid") > 1).cast("bigint").alias("relanded"),
        F.sum("n_stray").cast("bigint").alias("strays"),
        F.max("dt").alias("latest_dt"),
    )


def export_rows(valid: DataFrame, records: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Raw-shaped rows: every record of a valid landing, minus rejected files.

    Carries the file identity (``landing_id, file_path, landed_at, file_size``)
    so that later steps can keep the newest copy of each set.
    """
    files = valid.select("landing_id", "athlete_id", "dt", "file_path", "landed_at", "file_size")
    if rejected is not None:
        files = files.join(rejected.select("landing_id"), "landing_id", "left_anti")
    return records.select("landing_id", "record_no", *EXPORT_FIELDS).join(files, "landing_id")


def land_snapshot(exports: DataFrame, root: str, landings: DataFrame | None = None) -> None:
    """Store exports as CSV under ``athlete_id=…/dt=…/`` folders of ``root``.

    ``exports`` holds one row per record with ``athlete_id``, ``landing_id``,
    ``landed_at``, ``record_no`` and the fourteen texts. ``landings`` lists the
    landed files (``athlete_id, landing_id, landed_at``), so that one without
    records counts too; without it, landings are taken from the records. Both
    may name the run date ``dt``, which is today by default.

    When one (athlete, date) landed more than once, the latest landing is
    stored. Dynamic partition overwrite replaces only the dates being written.
    An export without records replaces its date by a line without a record
    number, which :func:`read_snapshot` leaves out.
    """
    dated = lambda df: df if "dt" in df.columns else df.withColumn("dt", F.current_date())
    exports = dated(exports)
    landings = dated(exports if landings is None else landings)
    latest = landings.groupBy("athlete_id", "dt").agg(F.max_by("landing_id", F.struct("landed_at", "landing_id")).alias("landing_id"))
    (
        latest.join(exports.select("landing_id", "record_no", *EXPORT_FIELDS), "landing_id", "left")
        .select("athlete_id", "dt", "record_no", *EXPORT_FIELDS)
        .repartition("athlete_id", "dt")
        .sortWithinPartitions("athlete_id", "dt", "record_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("athlete_id", "dt")
        .options(**CSV_WRITE_OPTIONS)
        .csv(root)
    )


def land_export(exports: DataFrame, root: str, athletes: DataFrame | None = None, day: dt.date | None = None) -> str:
    """Land exports that were downloaded by hand under ``day``, today by default; return the folder.

    ``exports`` has an ``athlete_id`` and the fourteen texts, one row a record.
    ``athletes`` lists whose exports these are, which matters for exports without
    records; by default they are those with records. Each one replaces what its
    athlete landed on that day, and nothing else.
    """
    day = day or exports.sparkSession.sql("SELECT current_date()").first()[0]
    athletes = (exports if athletes is None else athletes).select("athlete_id").distinct()
    # One athlete's export at a time is numbered, in the order of its rows.
    order = Window.partitionBy("athlete_id").orderBy(F.monotonically_increasing_id())
    identity = {"landing_id": F.col("athlete_id"), "landed_at": F.lit(day).cast("timestamp_ntz"), "dt": F.lit(day)}
    rows = exports.withColumn("record_no", F.row_number().over(order)).withColumns(identity)
    land_snapshot(rows, root, athletes.withColumns(identity))
    return root


# CSV options that round-trip the exports: doubled quotes, embedded line
# breaks, NULL as an unquoted empty field and '' as a quoted empty one.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "enforceSchema": "true",
}


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Read back what :func:`land_snapshot` stored: ``athlete_id, dt, record_no`` and the texts."""
    schema = T.StructType(
        [T.StructField("record_no", T.IntegerType())]
        + list(EXPORT_TEXT_SCHEMA.fields)
        + [T.StructField("athlete_id", T.LongType()), T.StructField("dt", T.DateType())]
    )
    return (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("mode", "FAILFAST")
        .csv(root)
        .where("record_no IS NOT NULL")
        .select("athlete_id", "dt", "record_no", *EXPORT_FIELDS)
    )


# Holds the text of a record that does not have fourteen fields.
MALFORMED = "_malformed"


def export_csv_reader(spark: SparkSession):
    """A reader of the fourteen texts by position that keeps ragged records, with their text in ``_malformed``."""
    schema = T.StructType([*EXPORT_TEXT_SCHEMA.fields, T.StructField(MALFORMED, T.StringType())])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).options(mode="PERMISSIVE", columnNameOfCorruptRecord=MALFORMED)


def field_count() -> Column:
    """Fields of a record read by :func:`export_csv_reader`; 0 if it is malformed in another way."""
    commas = F.regexp_count(F.regexp_replace(MALFORMED, '"[^"]*+"', ""), F.lit(","))
    counted = F.when(commas + 1 != EXPORT_FIELD_COUNT, commas + 1).otherwise(0)
    return F.when(F.col(MALFORMED).isNull(), EXPORT_FIELD_COUNT).otherwise(counted).cast("int")


def plain_path(uri: Column) -> Column:
    """``_metadata.file_path`` is a URL-encoded URI; compare paths in plain form."""
    return F.regexp_replace(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), "^file:(//)?", "")


def read_export_csv(spark: SparkSession, files: DataFrame, keep_ragged: bool = False) -> DataFrame:
    """Read export CSV files by position into the fourteen texts, with file identity.

    ``files`` has ``landing_id`` and ``location`` (the absolute path of that
    file version). The schema is explicit and never inferred; the header line
    is skipped and fields bind by position, so a reordered header does not
    move values. A record with the wrong number of fields fails the read; with
    ``keep_ragged`` it is returned, and ``n_fields`` counts each record's fields.
    Record numbers follow file order: a multi-line CSV file is not splittable,
    so one task reads each file front to back and the row id within the task
    counts its records.
    """
    locations = [r["location"] for r in files.select("location").collect()]
    if not locations:
        empty = T.StructType(
            [T.StructField("landing_id", T.LongType()), T.StructField("record_no", T.IntegerType())]
            + list(EXPORT_TEXT_SCHEMA.fields)
            + [T.StructField("file_size", T.LongType()), T.StructField("file_modified_at", T.TimestampNTZType())]
            + [T.StructField("n_fields", T.IntegerType())] * keep_ragged
        )
        return spark.createDataFrame([], empty)
    rows = (
        export_csv_reader(spark)
        .option("mode", "PERMISSIVE" if keep_ragged else "FAILFAST")
        .csv(locations)
        .select(
            *EXPORT_FIELDS,
            field_count().alias("n_fields"),
            plain_path(F.col("_metadata.file_path")).alias("location"),
            F.col("_metadata.file_size").alias("file_size"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_modified_at"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    first = rows.groupBy("location").agg(F.min("_row").alias("_first"))
    ids = files.select("landing_id", F.regexp_replace("location", "^file:(//)?", "").alias("location"))
    return (
        rows.join(first, "location")
        .join(ids, "location")
        .select(
            "landing_id",
            (F.col("_row") - F.col("_first") + 1).cast("int").alias("record_no"),
            *EXPORT_FIELDS,
            "file_size",
            "file_modified_at",
            *["n_fields"] * keep_ragged,
        )
    )


def export_cadence(valid: DataFrame) -> DataFrame:
    """Days and missed weeks between an athlete's consecutive export dates.

    Landings on one date count once. After an athlete's last date, missed weeks
    run up to the week of the latest export of anyone, so a schedule that
    stopped shows up as well.
    """
    dates = valid.select("athlete_id", "dt").distinct()
    latest = F.lit(dates.agg(F.max("dt")).first()[0]).cast("date")
    following = F.lead("dt").over(Window.partitionBy("athlete_id").orderBy("dt"))
    week = lambda c: F.trunc(c, "week")
    weeks = (F.datediff(week(F.coalesce(F.col("next_dt"), latest)), week("dt")) / 7).cast("bigint")
    return dates.withColumn("next_dt", following).select(
        "athlete_id",
        "dt",
        "next_dt",
        F.datediff("next_dt", "dt").cast("bigint").alias("days_to_next"),
        F.when(F.col("next_dt").isNotNull(), weeks - F.when(weeks > 0, 1).otherwise(0)).otherwise(weeks).alias("weeks_missed"),
    )
