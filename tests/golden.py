"""Two small exports (made up for the tests) and their expected results."""

import datetime as dt

HEADER = "title,start_time,end_time,description,exercise_title,superset_id,exercise_notes,set_index,set_type,weight_lbs,reps,distance_miles,duration_seconds,rpe"

# Export A: three sets of one workout and a ride that crosses midnight into Monday.
DUMP_A = [
    ("Push 💪", "Dec 29, 2025, 6:00 PM", "Dec 29, 2025, 7:05 PM", "", "Bench Press", None, "", "0", "warmup", "95", "10", None, None, None),
    ("Push 💪", "Dec 29, 2025, 6:00 PM", "Dec 29, 2025, 7:05 PM", "", "Bench Press", None, 'felt "easy", paused', "1", "normal", "137.5", "5", None, None, "8.5"),
    ("Push 💪", "Dec 29, 2025, 6:00 PM", "Dec 29, 2025, 7:05 PM", "", "Cycling", None, "", "0", "normal", None, None, "2.5", "600", None),
    ("Ride", "Jan 4, 2026, 11:30 PM", "Jan 5, 2026, 12:15 AM", "", "Cycling", None, "", "0", "normal", None, None, "10.25", "2700", None),
]
# Export B: all of A, a new workout and a backdated one.
DUMP_B = DUMP_A + [
    ("Pull", "Jan 12, 2026, 12:00 PM", "Jan 12, 2026, 1:00 PM", "", "Bench Press", "0", "", "0", "normal", "138", "8", None, None, "n/a"),
    ("Pull", "Jan 12, 2026, 12:00 PM", "Jan 12, 2026, 1:00 PM", "", "Pull Up", "0", "", "0", "normal", None, "12", None, None, None),
    ("Pull", "Jan 12, 2026, 12:00 PM", "Jan 12, 2026, 1:00 PM", "", "Row", None, "", "0", "normal", "100", "6", None, None, None),
    ("Pull", "Jan 12, 2026, 12:00 PM", "Jan 12, 2026, 1:00 PM", "", "Row", None, "", "1", "normal", "100", "9", None, None, None),
    ("Backdated", "Jan 2, 2026, 7:00 AM", "Jan 2, 2026, 7:30 AM", "", "Squat", None, "", "0", "normal", "225", "3", None, None, None),
]

ATHLETE = 7


def landing(landing_id, day, landed_at, n_records):
    return (
        landing_id,
        f"landing/exports/athlete={ATHLETE}/dt={day}/export.csv",
        ATHLETE,
        dt.date.fromisoformat(day),
        landed_at,
        100 * (n_records + 1),
        HEADER,
    )


LANDED_SCHEMA = "landing_id bigint, file_path string, athlete_id bigint, dt date, landed_at timestamp_ntz, file_size bigint, header string"
RECORD_SCHEMA = (
    "landing_id bigint, record_no int, n_fields int, title string, start_time string, end_time string, description string, "
    "exercise_title string, superset_id string, exercise_notes string, set_index string, set_type string, weight_lbs string, "
    "reps string, distance_miles string, duration_seconds string, rpe string"
)
MARKS_SCHEMA = "pipeline_name string, athlete_id bigint, last_watermark_ts timestamp_ntz, last_run_ts timestamp_ntz, rows_loaded_last_run bigint"


def records(landing_id, dump, n_fields=14):
    return [(landing_id, i + 1, n_fields) + r for i, r in enumerate(dump)]


def tables(spark, landings, recs, marks=()):
    return (
        spark.createDataFrame(landings, LANDED_SCHEMA),
        spark.createDataFrame(recs, RECORD_SCHEMA),
        spark.createDataFrame(list(marks), MARKS_SCHEMA),
    )
