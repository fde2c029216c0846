"""Alert and timer queries."""

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import alerts as jobs
from emberline.model import FEED_READINGS, READINGS, SENSOR_LINES, SENSOR_TEMP
from emberline.operators.alerts import jump_alerts, rising_alerts
from emberline.queries.inputs import replay_job, load_valid_readings
from emberline.queries.shared_sql import VALID_LINES_SQL, VALID_READINGS_SQL
from emberline.sinks.tables import AppendTable
from emberline.sources.files import read_table, stream_parquet, table_path
from emberline.storage import new_scratch_path
from emberline.streaming.replay import Replay
from emberline.streaming.runner import Run
from emberline.streaming.timers import stop_after_last_timer

_JUMPS_SQL = """
SELECT seq, id, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS last_temperature, temperature
FROM {readings} QUALIFY abs(temperature - last_temperature) > 10
"""

JUMP_ALERT_HISTORY_SQL = _JUMPS_SQL.format(readings=VALID_READINGS_SQL)


def jump_alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every jump of more than 10 degrees between a sensor's consecutive stored readings."""
    return jump_alerts(load_valid_readings(spark, folder))


JUMP_ALERT_STREAM_SQL = _JUMPS_SQL.format(readings=VALID_LINES_SQL)


def jump_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the jump alerts for a line stream, each emitted exactly once across a restart."""
    replay = Replay(spark, folder)
    alerts = replay.table("alerts")
    replay.play(
        jobs.alert_on_jumps,
        replay.stream(SENSOR_LINES),
        alerts,
        replay.table("rejects"),
    )
    return alerts.read(spark)


JUMP_ALERT_WARM_START_SQL = f"""
SELECT seq, id, coalesce(previous, stored) AS last_temperature, temperature, previous IS NULL AS from_store
FROM (SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous FROM {VALID_READINGS_SQL})
LEFT JOIN (SELECT id, temperature AS stored FROM sensor_temp WHERE isfinite(temperature)) USING (id)
WHERE abs(temperature - last_temperature) > 10
"""


def jump_alert_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Return streaming jump alerts, initializing each sensor's state from its stored temperature."""
    replay = Replay(spark, folder)
    alerts = replay.table("alerts")
    replay.play(
        jobs.alert_on_jumps_from_store,
        replay.stream(READINGS),
        read_table(spark, folder, SENSOR_TEMP),
        alerts,
    )
    return alerts.read(spark)


def rising_alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event times at which a sensor's stored temperature had risen and not fallen for ten seconds."""
    return rising_alerts(load_valid_readings(spark, folder), 10).withColumnRenamed(
        "fire_at", "fire_s"
    )


def rising_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return streaming alerts for temperatures that rose and did not fall for five seconds of arrival time."""
    return replay_job(
        spark, folder, jobs.alert_on_rises, by_arrival_clock=True, interval_ms=5000
    )


SILENT_SENSOR_ALERTS_SQL = f"""
SELECT id, clock + 60000 AS fire_ms, temperature AS last_temperature
FROM (SELECT *, epoch_ms(arrived_at) AS clock FROM {VALID_READINGS_SQL})
QUALIFY fire_ms <= coalesce(lead(clock) OVER (PARTITION BY id ORDER BY clock, seq), max(clock) OVER ())
"""


def silent_sensor_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return streaming alerts for sensors that were inactive for one minute of arrival time."""
    return replay_job(
        spark, folder, jobs.alert_on_silence, by_arrival_clock=True, timeout_ms=60_000
    )


EVENT_TIME_TIMERS_SQL = f"""
SELECT DISTINCT id, epoch_s + 60 AS fire_s FROM {VALID_READINGS_SQL} QUALIFY fire_s <= max(epoch_s) OVER ()
"""


def event_time_timers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the follow-up timers that fired on a stream, 60 seconds of event time after a sensor's readings."""
    return replay_job(spark, folder, jobs.follow_up_readings, delay=60)


def wall_clock_timers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rising alerts and follow-ups fired by processing-time timers five seconds after readings arrive."""
    root = new_scratch_path(spark, "timers")
    delay_ms = 5000
    sink = AppendTable((root / "fired").path)
    run = Run((root / "checkpoint").path, every="1 second", cache_input=False)
    readings = stream_parquet(spark, table_path(folder, READINGS), READINGS.schema)
    job = jobs.alert_on_wall_clock(
        readings, sink, run=run, interval_ms=delay_ms, follow_up_ms=delay_ms
    )
    stop_after_last_timer(job, delay_ms)
    return sink.read(spark)


ASCENDING_TIME_VIOLATIONS_SQL = """
SELECT seq, id, epoch_ms,
       max(epoch_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark_ms
FROM feed_readings QUALIFY epoch_ms <= watermark_ms
"""


def ascending_time_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings in the fast feed that arrived out of event-time order."""
    return replay_job(
        spark, folder, jobs.alert_on_disorder, FEED_READINGS
    ).withColumnRenamed("watermark", "watermark_ms")


ANOMALY_SCORE_STREAM_SQL = f"""
SELECT seq, id, if(isfinite(temperature), (temperature - mean) / deviation, NULL) AS score, abs(score) > 3 AS is_anomaly
FROM feed_readings
LEFT JOIN (SELECT id, avg(temperature) AS mean, stddev_pop(temperature) AS deviation
           FROM {VALID_READINGS_SQL} GROUP BY id HAVING min(temperature) < max(temperature)) USING (id)
"""


def anomaly_score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score the fast feed against baselines fitted on stored readings."""
    replay = Replay(spark, folder)
    baselines_path = replay.path("baselines")
    scores = replay.table("scores")
    jobs.learn_baselines(read_table(spark, folder, READINGS), baselines_path)
    replay.play(
        jobs.score_anomalies, replay.stream(FEED_READINGS), baselines_path, scores
    )
    return scores.read(spark)
