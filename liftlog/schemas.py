"""Column lists and schemas of the layers."""

from pyspark.sql import types as T

# The fourteen export fields, in file order. Records bind to them by position.
EXPORT_FIELDS = [
    "title",
    "start_time",
    "end_time",
    "description",
    "exercise_title",
    "superset_id",
    "exercise_notes",
    "set_index",
    "set_type",
    "weight_lbs",
    "reps",
    "distance_miles",
    "duration_seconds",
    "rpe",
]

# The header line a well-formed export starts with.
EXPECTED_HEADER = ",".join(EXPORT_FIELDS)

EXPORT_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EXPORT_FIELDS])

WHOLE = T.DecimalType(38, 0)

# Typed set columns, in bronze order (after the entity and key columns).
SET_COLUMNS = [
    ("title", T.StringType()),
    ("start_time", T.TimestampNTZType()),
    ("end_time", T.TimestampNTZType()),
    ("description", T.StringType()),
    ("exercise_title", T.StringType()),
    ("superset_id", T.StringType()),
    ("exercise_notes", T.StringType()),
    ("set_index", WHOLE),
    ("set_type", T.StringType()),
    ("weight_lbs", WHOLE),
    ("reps", WHOLE),
    ("distance_miles", T.DoubleType()),
    ("duration_seconds", WHOLE),
    ("rpe", WHOLE),
]
SET_FIELDS = [c for c, _ in SET_COLUMNS]

# Bronze: one typed row per set, keyed by (athlete_id, set_pk).
BRONZE_COLUMNS = ["athlete_id", "set_pk"] + SET_FIELDS
BRONZE_SCHEMA = T.StructType(
    [T.StructField("athlete_id", T.LongType()), T.StructField("set_pk", T.StringType())]
    + [T.StructField(c, t) for c, t in SET_COLUMNS]
)

# Typed rows still carry their record identity.
TYPED_COLUMNS = ["landing_id", "record_no", "athlete_id", "set_pk"] + SET_FIELDS

# Raw: the fourteen texts of every loaded record plus its file identity.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("dt", T.DateType()),
        T.StructField("landing_id", T.LongType()),
        T.StructField("record_no", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in EXPORT_FIELDS]
    + [
        T.StructField("_loaded_at", T.TimestampNTZType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("file_size", T.LongType()),
    ]
)
RAW_COLUMNS = ["athlete_id", "dt", "landing_id", "record_no"] + EXPORT_FIELDS + ["_loaded_at"]

CONTROL_SCHEMA = T.StructType(
    [
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("last_watermark_ts", T.TimestampNTZType()),
        T.StructField("last_run_ts", T.TimestampNTZType()),
        T.StructField("rows_loaded_last_run", T.LongType()),
    ]
)
CONTROL_COLUMNS = [f.name for f in CONTROL_SCHEMA.fields]

# One row per loaded file version: its identity, its records and the time span of its workouts.
FILE_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("dt", T.DateType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("first_end_time", T.TimestampNTZType()),
        T.StructField("last_end_time", T.TimestampNTZType()),
    ]
)

SESSION_VOLUME_COLUMNS = [
    "athlete_id",
    "session_start_time",
    "session_end_time",
    "title",
    "total_sets",
    "total_volume_lbs",
    "total_reps",
    "total_cardio_duration_seconds",
    "total_cardio_distance_miles",
]
WEEKLY_TOTALS_COLUMNS = [
    "athlete_id",
    "week_start",
    "num_workouts",
    "total_volume_lbs",
    "total_sets",
    "total_cardio_duration_seconds",
    "total_cardio_distance_miles",
]
PERSONAL_RECORDS_COLUMNS = ["athlete_id", "exercise_title", "pr_weight_lbs", "pr_reps", "achieved_at"]

_GOLD_TYPES = {
    "athlete_id": T.LongType(),
    "title": T.StringType(),
    "exercise_title": T.StringType(),
    "num_workouts": T.LongType(),
    "total_sets": T.LongType(),
    "total_cardio_distance_miles": T.DoubleType(),
} | {c: T.TimestampNTZType() for c in ("session_start_time", "session_end_time", "week_start", "achieved_at")}
GOLD_SCHEMAS = {
    name: T.StructType([T.StructField(c, _GOLD_TYPES.get(c, WHOLE)) for c in columns])
    for name, columns in [
        ("session_volume", SESSION_VOLUME_COLUMNS),
        ("weekly_totals", WEEKLY_TOTALS_COLUMNS),
        ("personal_records", PERSONAL_RECORDS_COLUMNS),
    ]
}

# This project's pipeline name in the control table; names compare exactly.
PIPELINE_NAME = "workouts"
# The mark a fresh control row starts from.
SEED_MARK = "1900-01-01 00:00:00"
