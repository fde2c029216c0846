"""Queries for windowed aggregations, sessions and late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from emberline.jobs import windows as jobs
from emberline.model import READINGS, SENSOR_LINES
from emberline.operators import lateness, watermarks
from emberline.operators.lateness import ON_TIME, LatenessPolicy
from emberline.operators.routing import union_streams
from emberline.operators.sessions import sessionize, find_runs_above_threshold
from emberline.operators.windows import (
    END,
    START,
    TimeWindows,
    coldest_record,
    with_row_count,
    minimum_and_last_time,
    roll_up,
    summarize_windows,
)
from emberline.queries.inputs import replay_job, load_valid_readings
from emberline.queries.shared_sql import (
    READINGS_WITH_PRIOR_MAX_TIME_SQL,
    VALID_READINGS_SQL,
    floor_sql,
)
from emberline.sinks.tables import AppendTable, KeyedTable
from emberline.streaming.replay import Replay
from emberline.streaming.runner import Job, Run

_FIFTEEN_SECOND_WINDOWS = TimeWindows(15)
_DEFAULT_LATENESS_POLICY = LatenessPolicy(delay=3, lateness=60)

# Readings with their 15-second window, watermark (3-second delay) and lateness status.
_CLASSIFIED_SQL = f"""(
  SELECT *, {floor_sql("epoch_s", 15)} AS start_s, highest - 3 AS watermark_s,
         CASE WHEN watermark_s >= start_s + 75 THEN 'too_late' WHEN watermark_s >= start_s + 15 THEN 'late_update'
              ELSE 'on_time' END AS status
  FROM {READINGS_WITH_PRIOR_MAX_TIME_SQL})"""

_MINIMUM_SQL = (
    "min(temperature) AS min_temperature, arg_max(epoch_s, seq) AS last_epoch_s"
)

TUMBLING_MIN_LATE_STREAM_SQL = f"""
SELECT id, start_s, {_MINIMUM_SQL} FROM {_CLASSIFIED_SQL} WHERE status <> 'too_late' GROUP BY ALL
"""


def tumbling_min_late_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's minimum temperature per 15-second tumbling window of a stream, with one minute of
    allowed lateness."""
    min_sink, _ = _run_window_min_job(spark, data_dir, size=15, delay=3, lateness=60)
    return min_sink.read(spark)


TOO_LATE_SIDE_OUTPUT_SQL = f"SELECT seq, id, epoch_s, temperature FROM {_CLASSIFIED_SQL} WHERE status = 'too_late'"


def too_late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-second window job's side output: readings that exceeded the one-minute allowed lateness."""
    _, too_late_sink = _run_window_min_job(
        spark, data_dir, size=15, delay=3, lateness=60
    )
    return too_late_sink.read(spark).drop("arrived_at")


SLIDING_MIN_LATE_STREAM_SQL = f"""
SELECT id, start_s, {_MINIMUM_SQL}
FROM (SELECT *, {floor_sql("epoch_s", 5)} - unnest([0, 5]) AS start_s FROM {READINGS_WITH_PRIOR_MAX_TIME_SQL})
WHERE highest IS NULL OR highest - 1 < start_s + 70 GROUP BY ALL
"""


def sliding_min_late_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's minimum temperature per 10-second window of a stream, sliding every 5 seconds, with one
    minute of allowed lateness."""
    min_sink, _ = _run_window_min_job(
        spark, data_dir, size=10, slide=5, delay=1, lateness=60
    )
    return min_sink.read(spark)


SLIDING_TOO_LATE_SIDE_OUTPUT_SQL = f"""
SELECT seq, id, epoch_s, temperature FROM {READINGS_WITH_PRIOR_MAX_TIME_SQL}
WHERE highest - 1 >= {floor_sql("epoch_s", 5)} + 70
"""


def sliding_too_late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding-window job's side output: readings that arrived too late for both of their windows."""
    _, too_late_sink = _run_window_min_job(
        spark, data_dir, size=10, slide=5, delay=1, lateness=60
    )
    return too_late_sink.read(spark).drop("arrived_at")


def _run_window_min_job(
    spark: SparkSession, data_dir: str, **job_kwargs: int
) -> tuple[KeyedTable, AppendTable]:
    replay = Replay(spark, data_dir)
    min_sink = replay.keyed_table("minima", "id", START)
    too_late_sink = replay.table("too_late")
    replay.play(
        jobs.keep_window_minima,
        replay.stream(READINGS),
        min_sink,
        too_late_sink,
        **job_kwargs,
    )
    return min_sink, too_late_sink


def session_average_late_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's session means over a stream, with a one-second gap and one minute of allowed lateness."""
    session_sink, _ = _run_session_mean_job(spark, data_dir)
    return session_sink.read(spark)


def session_too_late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session job's side output: readings that match no active session and whose own session has expired."""
    _, too_late_sink = _run_session_mean_job(spark, data_dir)
    return too_late_sink.read(spark)


def _run_session_mean_job(
    spark: SparkSession, data_dir: str
) -> tuple[KeyedTable, AppendTable]:
    replay = Replay(spark, data_dir)
    session_sink = replay.keyed_table("sessions", "id", END)
    too_late_sink = replay.table("too_late")
    replay.play(
        jobs.keep_session_means,
        replay.stream(READINGS),
        session_sink,
        too_late_sink,
        gap=1,
        delay=1,
        lateness=60,
    )
    return session_sink, too_late_sink


def lines_to_session_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's session means directly from a stream of raw lines, with a one-second gap."""
    replay = Replay(spark, data_dir)
    session_sink = replay.keyed_table("sessions", "id", END)
    side_outputs = map(replay.table, ("parsed", "too_late", "rejects"))
    replay.play(
        jobs.keep_session_means_from_lines,
        replay.stream(SENSOR_LINES),
        session_sink,
        *side_outputs,
        gap=1,
        delay=1,
    )
    return session_sink.read(spark)


def session_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and retractions of session means that a stream emits as late readings merge sessions."""
    replay = Replay(spark, data_dir)
    changelog_sink = replay.table("changes")
    too_late_sink = replay.table("too_late")
    replay.play(
        jobs.publish_session_changes,
        replay.stream(READINGS),
        changelog_sink,
        too_late_sink,
        gap=1,
        delay=1,
        lateness=60,
    )
    return changelog_sink.read(spark)


def windowed_user_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's most frequent temperature per 15-second window and per session of a stream, using a
    user-defined aggregate."""
    replay = Replay(spark, data_dir)
    job_specs = {
        "tumbling": (jobs.keep_window_aggregate, START),
        "session": (jobs.keep_session_aggregate, END),
    }
    sinks = {
        kind: replay.keyed_table(kind, "id", key)
        for kind, (_, key) in job_specs.items()
    }

    def start_jobs(readings_df: DataFrame, run: Run) -> Job:
        tumbling_job, session_job = (
            job(
                readings_df,
                sinks[kind],
                replay.table(f"too_late_for_{kind}"),
                run=run.branch(kind),
            )
            for kind, (job, _) in job_specs.items()
        )
        return tumbling_job + session_job

    replay.play(start_jobs, replay.stream(READINGS))
    return union_streams(
        *(
            sink.read(spark).select(lit(kind).alias("kind"), "*")
            for kind, sink in sinks.items()
        )
    )


TUMBLING_COUNT_AVERAGE_STREAM_SQL = f"""
SELECT id, {floor_sql("epoch_s", 10)} + 10 AS end_s, count(*) AS cnt, avg(temperature) AS avg_temperature
FROM {READINGS_WITH_PRIOR_MAX_TIME_SQL} WHERE highest IS NULL OR highest - 1 < end_s GROUP BY ALL
"""


def tumbling_count_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's count and mean per 10-second tumbling window of a stream, emitted once per window."""
    return replay_job(spark, data_dir, jobs.publish_window_means, size=10, delay=1)


def tumbling_count_average_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as :func:`tumbling_count_average_stream` using the job's SQL implementation."""
    return replay_job(
        spark, data_dir, jobs.publish_window_means, size=10, delay=1, by_sql=True
    )


MOVING_AVERAGE_STREAM_SQL = f"""
SELECT seq, id, epoch_s, count(*) OVER three AS cnt, avg(temperature) OVER three AS avg_temperature
FROM {READINGS_WITH_PRIOR_MAX_TIME_SQL} WHERE highest IS NULL OR epoch_s >= highest - 1
WINDOW three AS (PARTITION BY id ORDER BY epoch_s, seq ROWS 2 PRECEDING)
"""


def moving_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean over each streamed reading and the two preceding it in event time."""
    return replay_job(spark, data_dir, jobs.publish_moving_average, length=3, delay=1)


SLIDING_ARRIVAL_MIN_SQL = f"""
SELECT id, start_s, {_MINIMUM_SQL}
FROM (SELECT *, {floor_sql("epoch_us(arrived_at)", 3_000_000)} // 1000000 - unnest(range(0, 15, 3)) AS start_s
      FROM {VALID_READINGS_SQL})
GROUP BY ALL
"""


def sliding_arrival_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's minimum temperature per 15-second arrival-time window, sliding every 3 seconds."""
    return replay_job(
        spark,
        data_dir,
        jobs.publish_clock_minima,
        by_arrival_clock=True,
        size=15,
        slide=3,
    )


COUNT_WINDOW_MIN_SQL = f"""
SELECT id, window_no, {_MINIMUM_SQL}
FROM (SELECT *, (row_number() OVER (PARTITION BY id ORDER BY seq) + 9) // 10 AS window_no FROM {VALID_READINGS_SQL})
GROUP BY ALL HAVING count(*) = 10
"""


def count_window_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's minimum temperature per count window of ten streamed readings."""
    return replay_job(spark, data_dir, jobs.publish_count_window_minima, size=10)


WINDOW_COLDEST_RECORD_SQL = f"""
SELECT id, {floor_sql("epoch_s", 15)} AS start_s, seq, epoch_s, temperature FROM {VALID_READINGS_SQL}
QUALIFY row_number() OVER (PARTITION BY id, start_s ORDER BY temperature, seq) = 1
"""


def window_coldest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's coldest stored reading per 15-second window."""
    return summarize_windows(
        load_valid_readings(spark, data_dir), _FIFTEEN_SECOND_WINDOWS, coldest_record()
    )


WINDOW_ROLLUP_SQL = f"""
SELECT size_s, id, {floor_sql("epoch_s", "size_s")} AS start_s, count(*) AS cnt, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS avg_temperature
FROM (SELECT *, unnest([10, 60, 3600]) AS size_s FROM {VALID_READINGS_SQL}) GROUP BY ALL
"""


def window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each sensor's stored readings into 10-second, one-minute and one-hour windows."""
    return roll_up(load_valid_readings(spark, data_dir), (10, 60, 3600))


SESSION_MIN_SQL = f"""
SELECT id, min(epoch_s) AS start_s, max(epoch_s) + 10 AS end_s, count(*) AS cnt, {_MINIMUM_SQL}
FROM (SELECT *, count_if(starts) OVER (PARTITION BY id ORDER BY epoch_s, seq) AS session_no
      FROM (SELECT *, coalesce(epoch_s - lag(epoch_s) OVER (PARTITION BY id ORDER BY epoch_s, seq) > 10, true) AS starts
            FROM {VALID_READINGS_SQL}))
GROUP BY id, session_no
"""


def session_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's stored readings at gaps of over 10 seconds and compute each session's minimum."""
    return sessionize(
        load_valid_readings(spark, data_dir),
        10,
        with_row_count(minimum_and_last_time()),
    )


HOT_SPELLS_SQL = f"""
SELECT first(seq ORDER BY epoch_s, seq) AS first_seq, id, min(epoch_s) AS start_s, max(epoch_s) AS end_s,
       count(*) AS cnt, max(temperature) AS peak, bool_or(is_last) AS is_open
FROM (SELECT *, sum((temperature <= 30)::INT) OVER in_time AS spell_no, lead(seq) OVER in_time IS NULL AS is_last
      FROM {VALID_READINGS_SQL} WINDOW in_time AS (PARTITION BY id ORDER BY epoch_s, seq))
WHERE temperature > 30 GROUP BY id, spell_no
"""


def hot_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive stored readings above 30 degrees, with its length and peak."""
    return find_runs_above_threshold(load_valid_readings(spark, data_dir))


WATERMARK_TRACE_SQL = f"""
SELECT seq, id, epoch_s, watermark_s, greatest(watermark_s - epoch_s, 0) AS behind_s FROM {_CLASSIFIED_SQL}
"""


def watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark at each stored reading's arrival and how far the reading lagged behind it."""
    trace_df = watermarks.watermark_trace(
        load_valid_readings(spark, data_dir), _DEFAULT_LATENESS_POLICY.delay
    )
    return trace_df.withColumnsRenamed(
        {"watermark": "watermark_s", "behind": "behind_s"}
    )


LATE_READINGS_SQL = f"""
SELECT seq, id, epoch_s, temperature, start_s, watermark_s, status FROM {_CLASSIFIED_SQL} WHERE status <> 'on_time'
"""


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored readings that arrived after their window closed, classified as ``late_update`` or ``too_late``."""
    classified_df = lateness.classify_arrivals(
        load_valid_readings(spark, data_dir),
        _FIFTEEN_SECOND_WINDOWS,
        _DEFAULT_LATENESS_POLICY,
    )
    return classified_df.filter(col("status") != ON_TIME).select(
        "seq",
        "id",
        "epoch_s",
        "temperature",
        START,
        col("watermark").alias("watermark_s"),
        "status",
    )


WINDOW_FIRINGS_SQL = f"""
SELECT id, start_s, row_number() OVER so_far AS firing_no, kind, min(min_temperature) OVER so_far AS min_temperature,
       last_epoch_s
FROM (SELECT id, start_s, status AS kind, max(seq) AS last_seq, {_MINIMUM_SQL} FROM {_CLASSIFIED_SQL}
      WHERE status <> 'too_late' GROUP BY id, start_s, status, if(status = 'on_time', NULL, seq))
WINDOW so_far AS (PARTITION BY id, start_s ORDER BY last_seq)
"""


def window_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every firing of each 15-second window: the on-time result and each late update."""
    readings_df = load_valid_readings(spark, data_dir)
    return lateness.window_firings(
        readings_df,
        _FIFTEEN_SECOND_WINDOWS,
        minimum_and_last_time(),
        _DEFAULT_LATENESS_POLICY,
    )


LATENESS_PROFILE_SQL = f"""
SELECT delay_s, lateness_s,
       count(seq) - count(*) FILTER (overdue >= delay_s) AS on_time_cnt,
       count(*) FILTER (overdue >= delay_s AND overdue < delay_s + lateness_s) AS late_update_cnt,
       count(*) FILTER (overdue >= delay_s + lateness_s) AS too_late_cnt
FROM (SELECT *, unnest([0, 1, 60, 600]) AS lateness_s
      FROM (SELECT *, unnest([0, 1, 3, 10]) AS delay_s
            FROM (SELECT seq, highest - {floor_sql("epoch_s", 15)} - 15 AS overdue FROM {READINGS_WITH_PRIOR_MAX_TIME_SQL}
                  UNION ALL SELECT NULL, NULL)))
GROUP BY ALL
"""


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late and too-late stored readings for each combination of watermark delay and allowed lateness."""
    return lateness.lateness_profile(
        load_valid_readings(spark, data_dir),
        _FIFTEEN_SECOND_WINDOWS,
        (0, 1, 3, 10),
        (0, 1, 60, 600),
    )


LATE_BACKFILL_SQL = f"""
SELECT id, start_s, count(*) FILTER (status = 'too_late') AS added_cnt,
       min(temperature) FILTER (status <> 'too_late') AS old_min, min(temperature) AS new_min
FROM {_CLASSIFIED_SQL} GROUP BY ALL HAVING added_cnt > 0
"""


def late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the window job's table with its too-late readings and return the corrections."""
    min_sink, too_late_sink = _run_window_min_job(
        spark, data_dir, size=15, delay=3, lateness=60
    )
    return jobs.backfill_minima(spark, min_sink, too_late_sink, size=15)
