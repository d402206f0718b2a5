"""Reference SQL (DuckDB dialect) stating what each job returns.

The views ``landed_files``, ``export_records`` and ``pipeline_marks`` are the
landed tables. The statements restate the rules independently of the Spark
code; the tests run both and compare the results as multisets.
"""

# Regular expressions of the export's time layout and of decimal text.
TIME_TEXT = "[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}, [0-9]{1,2}:[0-9]{2} [AaPp][Mm]"
DECIMAL_TEXT = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{TIME_TEXT}') THEN try_strptime({c}, '%b %d, %Y, %I:%M %p') END"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{DECIMAL_TEXT}') THEN try_cast({c} AS DECIMAL(38,0)) END"


def _dbl(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{DECIMAL_TEXT}') THEN try_cast({c} AS DOUBLE) END"


VALID_EXPORTS_CTE = """valid AS (
  SELECT * FROM landed_files
  WHERE regexp_full_match(file_path, '.*dt=.*/export[.]csv') AND dt IS NOT NULL
)"""

RAGGED_CTE = """ragged AS (
  SELECT r.landing_id, any_value(v.athlete_id) AS athlete_id, count(*) AS bad_records, min(r.record_no) AS first_bad_record
  FROM export_records r JOIN valid v USING (landing_id)
  WHERE r.n_fields <> 14 GROUP BY r.landing_id
)"""

LOADED_CTE = """loaded AS (
  SELECT r.*, v.athlete_id, v.dt, v.landed_at, v.file_path
  FROM export_records r JOIN valid v USING (landing_id)
  WHERE r.landing_id NOT IN (SELECT landing_id FROM ragged)
)"""

TYPED_CTE = f"""typed AS (
  SELECT landing_id, record_no, athlete_id, dt, landed_at,
    md5(start_time || '|' || exercise_title || '|' || set_index) AS set_pk,
    title,
    {_ts('start_time')} AS start_time,
    {_ts('end_time')} AS end_time,
    nullif(description, '') AS description,
    exercise_title,
    nullif(superset_id, '') AS superset_id,
    nullif(exercise_notes, '') AS exercise_notes,
    {_num('set_index')} AS set_index,
    set_type,
    {_num('weight_lbs')} AS weight_lbs,
    {_num('reps')} AS reps,
    {_dbl('distance_miles')} AS distance_miles,
    {_num('duration_seconds')} AS duration_seconds,
    {_num('rpe')} AS rpe
  FROM loaded
)"""

BRONZE_COLS = (
    "athlete_id, set_pk, title, start_time, end_time, description, exercise_title, superset_id, "
    "exercise_notes, set_index, set_type, weight_lbs, reps, distance_miles, duration_seconds, rpe"
)

BRONZE_CTE = f"""ranked AS (
  SELECT *, max(struct_pack(dt := dt, landed_at := landed_at, landing_id := landing_id))
      OVER (PARTITION BY athlete_id, set_pk) AS newest,
    struct_pack(dt := dt, landed_at := landed_at, landing_id := landing_id) AS mine
  FROM typed
), bronze AS (
  SELECT {BRONZE_COLS} FROM ranked WHERE mine = newest
)"""

SESSIONS_CTE = """sessions AS (
  SELECT athlete_id, start_time AS session_start_time, end_time AS session_end_time, title,
    count(*) AS total_sets,
    CAST(sum(weight_lbs * reps) AS DECIMAL(38,0)) AS total_volume_lbs,
    CAST(sum(reps) AS DECIMAL(38,0)) AS total_reps,
    CAST(sum(duration_seconds) AS DECIMAL(38,0)) AS total_cardio_duration_seconds,
    sum(distance_miles) AS total_cardio_distance_miles
  FROM bronze GROUP BY ALL
)"""

WEEKLY_CTE = """weekly AS (
  SELECT athlete_id, date_trunc('week', session_start_time) AS week_start,
    count(*) AS num_workouts,
    CAST(sum(total_volume_lbs) AS DECIMAL(38,0)) AS total_volume_lbs,
    CAST(sum(total_sets) AS BIGINT) AS total_sets,
    CAST(sum(total_cardio_duration_seconds) AS DECIMAL(38,0)) AS total_cardio_duration_seconds,
    sum(total_cardio_distance_miles) AS total_cardio_distance_miles
  FROM sessions GROUP BY ALL
)"""

MARKS_CTE = """marks AS (
  SELECT athlete_id, max(last_watermark_ts) AS mark FROM pipeline_marks
  WHERE pipeline_name = 'workouts' AND athlete_id IS NOT NULL GROUP BY athlete_id
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


BASE = (VALID_EXPORTS_CTE, RAGGED_CTE, LOADED_CTE, TYPED_CTE)
WITH_BRONZE = BASE + (BRONZE_CTE,)

LIST_LANDED_FILES_SQL = _with(VALID_EXPORTS_CTE) + """
SELECT landing_id, athlete_id, file_path, dt, landed_at, file_size,
  landed_at >= max(landed_at) OVER (PARTITION BY file_path) AS is_current
FROM valid"""

REJECT_RAGGED_FILES_SQL = _with(VALID_EXPORTS_CTE, RAGGED_CTE) + "SELECT * FROM ragged"

HEADER_MISMATCH_FILES_SQL = _with(VALID_EXPORTS_CTE) + """
SELECT landing_id, athlete_id,
  CASE WHEN regexp_replace(header, '^' || chr(65279), '') = 'title,start_time,end_time,description,exercise_title,superset_id,exercise_notes,set_index,set_type,weight_lbs,reps,distance_miles,duration_seconds,rpe' THEN 'bom'
       WHEN list_sort(string_split(header, ',')) = list_sort(string_split('title,start_time,end_time,description,exercise_title,superset_id,exercise_notes,set_index,set_type,weight_lbs,reps,distance_miles,duration_seconds,rpe', ',')) THEN 'reordered'
       ELSE 'other' END AS kind
FROM valid
WHERE header <> 'title,start_time,end_time,description,exercise_title,superset_id,exercise_notes,set_index,set_type,weight_lbs,reps,distance_miles,duration_seconds,rpe'"""

LANDING_INVENTORY_SQL = """
WITH f AS (
  SELECT *, regexp_full_match(file_path, '.*dt=.*/export[.]csv') AND dt IS NOT NULL AS ok FROM landed_files
)
SELECT athlete_id,
  count(*) FILTER (WHERE ok) AS valid_landings,
  (SELECT count(*) FROM (SELECT file_path FROM f f2 WHERE f2.ok AND f2.athlete_id = f.athlete_id GROUP BY file_path HAVING count(*) > 1)) AS relanded,
  count(*) FILTER (WHERE NOT ok) AS strays,
  max(dt) FILTER (WHERE ok) AS latest_dt
FROM f GROUP BY athlete_id"""

TYPED_SETS_SQL = _with(*BASE) + """
SELECT landing_id, record_no, athlete_id, set_pk, title, start_time, end_time, description, exercise_title,
  superset_id, exercise_notes, set_index, set_type, weight_lbs, reps, distance_miles, duration_seconds, rpe
FROM typed"""

DEDUPE_SNAPSHOTS_SQL = _with(*WITH_BRONZE) + "SELECT * FROM bronze"

SESSION_VOLUME_SQL = _with(*WITH_BRONZE, SESSIONS_CTE) + "SELECT * FROM sessions"

WEEKLY_TOTALS_SQL = _with(*WITH_BRONZE, SESSIONS_CTE, WEEKLY_CTE) + "SELECT * FROM weekly"

PERSONAL_RECORDS_SQL = _with(*WITH_BRONZE) + """
SELECT athlete_id, exercise_title, weight_lbs AS pr_weight_lbs, reps AS pr_reps, end_time AS achieved_at
FROM bronze WHERE weight_lbs IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY athlete_id, exercise_title
  ORDER BY weight_lbs DESC, end_time ASC NULLS LAST, reps DESC NULLS LAST, set_pk ASC NULLS LAST) = 1"""

CHECK_UNIQUE_SQL = _with(*WITH_BRONZE) + """
SELECT athlete_id, set_pk, count(*) AS n FROM bronze WHERE set_pk IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = _with(*WITH_BRONZE) + """
SELECT * FROM (
  SELECT athlete_id, 'set_pk' AS column_name, count(*) FILTER (WHERE set_pk IS NULL) AS failures FROM bronze GROUP BY 1
  UNION ALL SELECT athlete_id, 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM bronze GROUP BY 1
  UNION ALL SELECT athlete_id, 'end_time', count(*) FILTER (WHERE end_time IS NULL) FROM bronze GROUP BY 1
) WHERE failures > 0"""

QUALITY_REPORT_SQL = _with(
    *WITH_BRONZE,
    SESSIONS_CTE,
    WEEKLY_CTE,
    """prs AS (
  SELECT athlete_id, exercise_title FROM bronze WHERE weight_lbs IS NOT NULL GROUP BY ALL
)""",
) + """
SELECT * FROM (
  SELECT athlete_id, 'bronze' AS table_name, 'set_pk' AS column_name, 'unique' AS check_name,
    count(*) AS failures FROM (SELECT athlete_id, set_pk FROM bronze WHERE set_pk IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY 1
  UNION ALL SELECT athlete_id, 'bronze', 'set_pk', 'not_null', count(*) FILTER (WHERE set_pk IS NULL) FROM bronze GROUP BY 1
  UNION ALL SELECT athlete_id, 'bronze', 'start_time', 'not_null', count(*) FILTER (WHERE start_time IS NULL) FROM bronze GROUP BY 1
  UNION ALL SELECT athlete_id, 'bronze', 'end_time', 'not_null', count(*) FILTER (WHERE end_time IS NULL) FROM bronze GROUP BY 1
  UNION ALL SELECT athlete_id, 'session_volume', 'session_start_time', 'unique', count(*)
    FROM (SELECT athlete_id, session_start_time FROM sessions WHERE session_start_time IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY 1
  UNION ALL SELECT athlete_id, 'session_volume', 'session_start_time', 'not_null', count(*) FILTER (WHERE session_start_time IS NULL) FROM sessions GROUP BY 1
  UNION ALL SELECT athlete_id, 'personal_records', 'exercise_title', 'unique', count(*)
    FROM (SELECT athlete_id, exercise_title FROM prs WHERE exercise_title IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY 1
  UNION ALL SELECT athlete_id, 'personal_records', 'exercise_title', 'not_null', count(*) FILTER (WHERE exercise_title IS NULL) FROM prs GROUP BY 1
  UNION ALL SELECT athlete_id, 'weekly_totals', 'week_start', 'unique', count(*)
    FROM (SELECT athlete_id, week_start FROM weekly WHERE week_start IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY 1
  UNION ALL SELECT athlete_id, 'weekly_totals', 'week_start', 'not_null', count(*) FILTER (WHERE week_start IS NULL) FROM weekly GROUP BY 1
) WHERE failures > 0"""

CURRENT_MARKS_SQL = """
SELECT DISTINCT pipeline_name, athlete_id, last_watermark_ts, last_run_ts, rows_loaded_last_run FROM pipeline_marks
QUALIFY row_number() OVER (PARTITION BY pipeline_name, athlete_id
  ORDER BY last_watermark_ts DESC, last_run_ts DESC NULLS LAST, rows_loaded_last_run DESC) = 1"""

SEED_CONTROL_SQL = """
SELECT pipeline_name, athlete_id, last_watermark_ts, last_run_ts, rows_loaded_last_run FROM pipeline_marks
UNION ALL
SELECT 'workouts', athlete_id, TIMESTAMP '1900-01-01 00:00:00', NULL::TIMESTAMP, 0::BIGINT
FROM (SELECT DISTINCT athlete_id FROM landed_files WHERE athlete_id IS NOT NULL) a
WHERE athlete_id NOT IN (SELECT athlete_id FROM pipeline_marks WHERE pipeline_name = 'workouts' AND athlete_id IS NOT NULL)"""

NEW_DATA_GATE_SQL = _with(
    VALID_EXPORTS_CTE,
    MARKS_CTE,
    """newest AS (
  SELECT athlete_id, landing_id FROM valid
  QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY dt DESC, landed_at DESC, landing_id DESC) = 1
)""",
    f"""recs AS (
  SELECT n.athlete_id, n.landing_id, coalesce(m.mark, TIMESTAMP '1900-01-01') AS mark, {_ts('r.end_time')} AS t, r.record_no
  FROM newest n LEFT JOIN marks m USING (athlete_id) LEFT JOIN export_records r ON r.landing_id = n.landing_id
)""",
    """g AS (
  SELECT athlete_id, landing_id, any_value(mark) AS mark,
    count(*) FILTER (WHERE record_no IS NOT NULL AND t IS NULL) > 0 AS failed,
    max(t) AS mx, count(*) FILTER (WHERE t > mark) AS n_new
  FROM recs GROUP BY athlete_id, landing_id
)""",
) + """
SELECT athlete_id, landing_id, mark AS current_mark, failed,
  CASE WHEN NOT failed THEN mx END AS new_watermark,
  CASE WHEN NOT failed THEN n_new END AS new_row_count,
  CASE WHEN NOT failed THEN coalesce(mx > mark, false) END AS has_new
FROM g"""

ROWS_PAST_MARK_SQL = _with(*BASE, MARKS_CTE) + """
SELECT t.landing_id, t.record_no, t.athlete_id, t.set_pk, t.title, t.start_time, t.end_time, t.description, t.exercise_title,
  t.superset_id, t.exercise_notes, t.set_index, t.set_type, t.weight_lbs, t.reps, t.distance_miles, t.duration_seconds, t.rpe
FROM typed t LEFT JOIN marks m USING (athlete_id)
WHERE t.end_time > coalesce(m.mark, TIMESTAMP '1900-01-01')"""

PR_HISTORY_SQL = _with(*WITH_BRONZE) + """
, best AS (
  SELECT athlete_id, exercise_title, end_time, max(weight_lbs) AS weight_lbs FROM bronze
  WHERE weight_lbs IS NOT NULL AND end_time IS NOT NULL GROUP BY ALL
), h AS (
  SELECT *, max(weight_lbs) OVER (PARTITION BY athlete_id, exercise_title ORDER BY end_time
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_best FROM best
)
SELECT athlete_id, exercise_title, end_time, weight_lbs, previous_best FROM h
WHERE previous_best IS NULL OR weight_lbs > previous_best"""

MONTHLY_EXERCISE_VOLUME_SQL = _with(*WITH_BRONZE) + """
SELECT athlete_id, exercise_title, CAST(date_trunc('month', start_time) AS DATE) AS month,
  count(*) AS n_sets, CAST(sum(weight_lbs * reps) AS DECIMAL(38,0)) AS volume_lbs
FROM bronze WHERE start_time IS NOT NULL GROUP BY ALL"""

SET_TYPE_MIX_SQL = _with(*WITH_BRONZE) + """
SELECT athlete_id, date_trunc('week', start_time) AS week_start, set_type, count(*) AS n_sets FROM bronze GROUP BY ALL"""

EFFORT_BY_EXERCISE_SQL = _with(*WITH_BRONZE) + """
SELECT athlete_id, exercise_title, count(*) AS rated_sets, avg(CAST(rpe AS DOUBLE)) AS avg_rpe
FROM bronze WHERE rpe IS NOT NULL GROUP BY ALL"""

CARDIO_PACE_SQL = _with(*WITH_BRONZE, SESSIONS_CTE) + """
SELECT athlete_id, session_start_time, session_end_time, title,
  CAST(total_cardio_duration_seconds AS DOUBLE) / total_cardio_distance_miles AS pace_seconds_per_mile
FROM sessions WHERE total_cardio_distance_miles > 0 AND total_cardio_duration_seconds IS NOT NULL"""

SUPERSET_SUMMARY_SQL = _with(*WITH_BRONZE) + """
SELECT athlete_id, start_time, superset_id,
  list_sort(list_distinct(list(exercise_title) FILTER (WHERE exercise_title IS NOT NULL))) AS exercises,
  count(*) AS n_sets
FROM bronze WHERE superset_id IS NOT NULL GROUP BY ALL"""

WORKOUT_DURATION_STATS_SQL = _with(*WITH_BRONZE, SESSIONS_CTE) + """
SELECT athlete_id, count(*) AS n_workouts, min(m) AS min_minutes, CAST(median(m) AS DOUBLE) AS median_minutes, max(m) AS max_minutes
FROM (SELECT athlete_id, date_diff('minute', session_start_time, session_end_time) AS m FROM sessions
      WHERE session_start_time IS NOT NULL AND session_end_time IS NOT NULL) GROUP BY athlete_id"""

MONTHLY_VOLUME_LEADERS_SQL = _with(*WITH_BRONZE) + """
, v AS (
  SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, athlete_id, CAST(sum(weight_lbs * reps) AS DECIMAL(38,0)) AS volume_lbs
  FROM bronze WHERE start_time IS NOT NULL GROUP BY ALL
)
SELECT month, CAST(rank AS INTEGER) AS rank, athlete_id, volume_lbs FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY volume_lbs DESC, athlete_id) AS rank FROM v WHERE volume_lbs IS NOT NULL
) WHERE rank <= 100"""

SESSION_GAPS_SQL = _with(*WITH_BRONZE, SESSIONS_CTE) + """
SELECT athlete_id, session_start_time, session_end_time, title,
  date_diff('minute', lag(session_end_time) OVER (PARTITION BY athlete_id ORDER BY session_start_time, session_end_time NULLS FIRST, title NULLS FIRST), session_start_time) AS gap_minutes
FROM sessions WHERE session_start_time IS NOT NULL"""

TRAINING_STREAKS_SQL = _with(*WITH_BRONZE, SESSIONS_CTE, WEEKLY_CTE) + """
, w AS (
  SELECT DISTINCT athlete_id, week_start FROM weekly WHERE week_start IS NOT NULL
), g AS (
  SELECT athlete_id, week_start,
    date_diff('day', DATE '1970-01-05', CAST(week_start AS DATE)) // 7 - row_number() OVER (PARTITION BY athlete_id ORDER BY week_start) AS grp
  FROM w
), runs AS (
  SELECT athlete_id, grp, count(*) AS len, min(week_start) AS s, max(week_start) AS e FROM g GROUP BY ALL
)
SELECT athlete_id, max(len) AS longest_streak, arg_min(s, struct_pack(a := -len, b := s)) AS streak_start, arg_max(len, e) AS current_streak
FROM runs GROUP BY athlete_id"""

SESSION_TITLE_CONFLICTS_SQL = _with(*WITH_BRONZE) + """
SELECT athlete_id, start_time, count(*) AS n_variants FROM (
  SELECT DISTINCT athlete_id, start_time, end_time, title FROM bronze WHERE start_time IS NOT NULL
) GROUP BY ALL HAVING count(*) > 1"""

KEY_COLLISION_REPORT_SQL = _with(VALID_EXPORTS_CTE, RAGGED_CTE, LOADED_CTE) + """
SELECT landing_id, md5(start_time || '|' || exercise_title || '|' || set_index) AS set_pk, any_value(athlete_id) AS athlete_id,
  count(*) AS n,
  count(DISTINCT struct_pack(a := title, b := start_time, c := end_time, d := description, e := exercise_title, f := superset_id,
    g := exercise_notes, h := set_index, i := set_type, j := weight_lbs, k := reps, l := distance_miles, m := duration_seconds, n := rpe)) = 1 AS identical_records
FROM loaded WHERE md5(start_time || '|' || exercise_title || '|' || set_index) IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1"""

MERGE_UPSERT_SQL = _with(
    *BASE,
    """newest AS (
  SELECT athlete_id, landing_id FROM valid
  QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY dt DESC, landed_at DESC, landing_id DESC) = 1
)""",
    """older AS (SELECT * FROM typed WHERE landing_id NOT IN (SELECT landing_id FROM newest))""",
    f"""target AS (
  SELECT {BRONZE_COLS} FROM (
    SELECT *, max(struct_pack(dt := dt, landed_at := landed_at, landing_id := landing_id)) OVER (PARTITION BY athlete_id, set_pk) AS nw,
      struct_pack(dt := dt, landed_at := landed_at, landing_id := landing_id) AS mine FROM older) WHERE nw = mine
)""",
    """tmark AS (SELECT athlete_id, max(end_time) AS m FROM target GROUP BY 1)""",
    f"""source AS (
  SELECT {', '.join('t.' + c for c in BRONZE_COLS.split(', '))} FROM typed t LEFT JOIN tmark USING (athlete_id)
  WHERE t.landing_id IN (SELECT landing_id FROM newest) AND t.end_time > coalesce(tmark.m, TIMESTAMP '1900-01-01')
)""",
    """conflict AS (
  SELECT DISTINCT t.athlete_id FROM target t JOIN (
    SELECT athlete_id, set_pk FROM source WHERE set_pk IS NOT NULL GROUP BY ALL HAVING count(*) > 1) s
  ON t.athlete_id = s.athlete_id AND t.set_pk = s.set_pk
)""",
) + """
SELECT * FROM target t WHERE athlete_id IN (SELECT athlete_id FROM conflict)
   OR NOT EXISTS (SELECT 1 FROM source s WHERE s.athlete_id = t.athlete_id AND s.set_pk = t.set_pk)
UNION ALL
SELECT * FROM source WHERE athlete_id NOT IN (SELECT athlete_id FROM conflict)"""

TRAINING_LOAD_SQL = _with(*WITH_BRONZE, SESSIONS_CTE) + """
, days AS (
  SELECT athlete_id, CAST(session_start_time AS DATE) AS day, sum(total_volume_lbs) AS volume
  FROM sessions WHERE session_start_time IS NOT NULL AND total_volume_lbs IS NOT NULL GROUP BY ALL
), loads AS (
  SELECT d.athlete_id, d.day,
    CAST(sum(e.volume) FILTER (WHERE e.day > d.day - 7) AS DECIMAL(38,0)) AS volume_7d,
    CAST(sum(e.volume) AS DECIMAL(38,0)) AS volume_28d
  FROM days d JOIN days e ON e.athlete_id = d.athlete_id AND e.day <= d.day AND e.day > d.day - 28
  GROUP BY d.athlete_id, d.day
)
SELECT *, CAST(volume_7d AS DOUBLE) / (CAST(nullif(volume_28d, 0) AS DOUBLE) / 4) AS load_ratio FROM loads"""

REFERENCE_SQL = {
    "training_load": TRAINING_LOAD_SQL,
    "list_landed_files": LIST_LANDED_FILES_SQL,
    "reject_ragged_files": REJECT_RAGGED_FILES_SQL,
    "header_mismatch_files": HEADER_MISMATCH_FILES_SQL,
    "landing_inventory": LANDING_INVENTORY_SQL,
    "typed_sets": TYPED_SETS_SQL,
    "dedupe_snapshots": DEDUPE_SNAPSHOTS_SQL,
    "full_refresh_rebuild": DEDUPE_SNAPSHOTS_SQL,
    "build_bronze_only": DEDUPE_SNAPSHOTS_SQL,
    "session_volume": SESSION_VOLUME_SQL,
    "weekly_totals": WEEKLY_TOTALS_SQL,
    "weekly_totals_ordered": WEEKLY_TOTALS_SQL + "\nORDER BY athlete_id, week_start NULLS LAST",
    "personal_records": PERSONAL_RECORDS_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "current_marks": CURRENT_MARKS_SQL,
    "seed_control": SEED_CONTROL_SQL,
    "new_data_gate": NEW_DATA_GATE_SQL,
    "rows_past_mark": ROWS_PAST_MARK_SQL,
    "pr_history": PR_HISTORY_SQL,
    "monthly_exercise_volume": MONTHLY_EXERCISE_VOLUME_SQL,
    "set_type_mix": SET_TYPE_MIX_SQL,
    "effort_by_exercise": EFFORT_BY_EXERCISE_SQL,
    "cardio_pace": CARDIO_PACE_SQL,
    "superset_summary": SUPERSET_SUMMARY_SQL,
    "workout_duration_stats": WORKOUT_DURATION_STATS_SQL,
    "monthly_volume_leaders": MONTHLY_VOLUME_LEADERS_SQL,
    "session_gaps": SESSION_GAPS_SQL,
    "training_streaks": TRAINING_STREAKS_SQL,
    "session_title_conflicts": SESSION_TITLE_CONFLICTS_SQL,
    "key_collision_report": KEY_COLLISION_REPORT_SQL,
    "merge_upsert": MERGE_UPSERT_SQL,
}
