"""Queries for running aggregates and changelogs that update on every reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from emberline.jobs import traces as jobs
from emberline.model import EVENTS, SENSOR_LINES
from emberline.operators import recipes
from emberline.operators.changelog import top_changelog
from emberline.operators.custom import aggregate_by_key, rolling_reduce
from emberline.operators.latest import with_map_sizes
from emberline.operators.rolling import (
    moving_average,
    moving_average_by_sql,
    rolling_sum,
    exponential_moving_average,
)
from emberline.queries.inputs import replay_job, load_valid_readings
from emberline.queries.shared_sql import VALID_READINGS_SQL
from emberline.streaming.replay import Replay

_CUMULATIVE_WINDOW_SQL = (
    f"FROM {VALID_READINGS_SQL} WINDOW so_far AS (PARTITION BY id ORDER BY seq)"
)

ROLLING_COLDEST_RECORD_SQL = f"""
SELECT seq, id, coldest.epoch_s AS coldest_epoch_s, coldest.temperature AS coldest_temperature
FROM (SELECT seq, id, min(struct_pack(temperature, seq, epoch_s)) OVER so_far AS coldest {_CUMULATIVE_WINDOW_SQL})
"""


def rolling_coldest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor's coldest record so far for each streamed reading."""
    return replay_job(spark, data_dir, jobs.trace_coldest)


ROLLING_MIN_LATEST_TIME_SQL = f"""
SELECT seq, id, epoch_s AS last_epoch_s, min(temperature) OVER so_far AS min_temperature {_CUMULATIVE_WINDOW_SQL}
"""


def rolling_min_latest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed reading's event time with its sensor's running minimum temperature."""
    return replay_job(spark, data_dir, jobs.trace_minimum)


ROLLING_MIN_NEXT_TIME_SQL = f"""
SELECT seq, id, epoch_s + (row_number() OVER so_far > 1)::INT AS next_epoch_s,
       min(temperature) OVER so_far AS min_temperature
{_CUMULATIVE_WINDOW_SQL}
"""


def rolling_min_next_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a user-defined reducer to stored readings to track the running minimum temperature and the last
    arrival's event time plus one second."""
    reduced_df = rolling_reduce(
        load_valid_readings(spark, data_dir), recipes.MIN_WITH_NEXT_TIME
    )
    return reduced_df.withColumnsRenamed(
        {"epoch_s": "next_epoch_s", "temperature": "min_temperature"}
    )


ROLLING_TEMPERATURE_SUM_SQL = f"SELECT seq, id, sum(temperature) OVER so_far AS sum_temperature {_CUMULATIVE_WINDOW_SQL}"


def rolling_temperature_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's running temperature sum over stored readings."""
    return rolling_sum(load_valid_readings(spark, data_dir))


RUNNING_AVERAGE_STATE_SQL = f"SELECT seq, id, avg(temperature) OVER so_far AS avg_temperature {_CUMULATIVE_WINDOW_SQL}"


def running_average_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's running mean over a stream, as a number and as a label (which the SQL omits)."""
    return replay_job(spark, data_dir, jobs.trace_mean)


PREVIOUS_READING_STATE_SQL = f"""
SELECT seq, id, temperature, row_number() OVER so_far - 1 AS earlier_cnt,
       lag(temperature) OVER so_far AS previous_temperature
{_CUMULATIVE_WINDOW_SQL}
"""


def previous_reading_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed reading with its sensor's prior reading count and previous temperature."""
    return replay_job(spark, data_dir, jobs.trace_previous)


RECENT_HISTORY_STATE_SQL = f"SELECT seq, id, list(temperature) OVER (so_far ROWS 2 PRECEDING) AS history {_CUMULATIVE_WINDOW_SQL}"


def recent_history_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor's last three temperatures for each streamed reading."""
    return replay_job(spark, data_dir, jobs.trace_history, length=3)


def keyed_fold_deadband(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a user-defined deadband rule that emits streamed readings over one degree from the last one emitted."""
    emitted_df = replay_job(
        spark, data_dir, jobs.apply_rule, rule=recipes.ONE_DEGREE_DEADBAND
    )
    return emitted_df.select("seq", "id", "temperature", "held_back")


def timed_rule_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a user-defined timer rule to raw lines to emit a per-sensor digest after ten readings or five seconds."""
    replay = Replay(spark, data_dir)
    lines_df = replay.stream(SENSOR_LINES, unix_millis("arrived_at"))
    sink = replay.table("digests")
    replay.play(
        jobs.apply_clocked_rule,
        lines_df,
        sink,
        replay.table("rejects"),
        rule=recipes.TEN_READING_DIGEST_RULE,
    )
    return sink.read(spark).select(
        "first_seq", "id", "reason", "closed_ms", "cnt", "max_temperature"
    )


LATEST_BY_SUBKEY_STATE_SQL = """
SELECT *, (count(*) OVER (PARTITION BY user_id))::INT AS entries
FROM (SELECT user_id, event_type, first(value ORDER BY event_id DESC, value DESC) AS latest_value
      FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND isfinite(value) GROUP BY ALL)
"""


def latest_by_subkey_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per user and event type in an event stream, with each user's entry count."""
    replay = Replay(spark, data_dir)
    sink = replay.keyed_table("entries", "user_id", "event_type")
    replay.play(jobs.keep_latest_by_type, replay.stream(EVENTS), sink)
    return with_map_sizes(sink.read(spark), "user_id")


MOVING_AVERAGE_HISTORY_SQL = f"""
SELECT seq, id, epoch_s, count(*) OVER three AS cnt, avg(temperature) OVER three AS avg_temperature
FROM {VALID_READINGS_SQL} WINDOW three AS (PARTITION BY id ORDER BY epoch_s, seq ROWS 2 PRECEDING)
"""


def moving_average_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean over each stored reading and the two preceding it in event time."""
    return moving_average(load_valid_readings(spark, data_dir))


def moving_average_named_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as :func:`moving_average_history` using its SQL implementation."""
    return moving_average_by_sql(load_valid_readings(spark, data_dir))


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average of stored readings with a smoothing factor of 0.1."""
    return exponential_moving_average(load_valid_readings(spark, data_dir), 0.1)


COUNT_CHANGELOG_SQL = """
WITH counted AS (
  SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM readings WHERE id IS NOT NULL)
SELECT seq, true AS is_add, id, n AS cnt FROM counted
UNION ALL SELECT seq, false, id, n - 1 FROM counted WHERE n > 1
"""


def count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's running row count as a changelog of retractions and inserts."""
    return replay_job(spark, data_dir, jobs.publish_count_changes)


AVERAGE_CHANGELOG_SQL = f"""
WITH means AS (SELECT seq, id, avg(temperature) OVER so_far AS mean, lead(seq) OVER so_far AS next_seq {_CUMULATIVE_WINDOW_SQL})
SELECT seq, true AS is_add, id, mean AS avg_temperature FROM means
UNION ALL SELECT next_seq, false, id, mean FROM means WHERE next_seq IS NOT NULL
"""


def average_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of each sensor's running mean, computed by a user-defined aggregate."""
    return replay_job(
        spark,
        data_dir,
        jobs.publish_aggregate_changes,
        aggregate=recipes.MEAN_TEMPERATURE,
    )


TOP_TWO_CHANGELOG_SQL = f"""
WITH lists AS (
  SELECT seq, id, max(temperature, 2) OVER so_far AS best, lead(seq) OVER so_far AS next_seq {_CUMULATIVE_WINDOW_SQL}),
entries AS (SELECT seq, next_seq, id, generate_subscripts(best, 1)::INT AS rank_no, unnest(best) AS temp FROM lists)
SELECT seq, true AS is_add, rank_no, id, temp FROM entries
UNION ALL SELECT next_seq, false, rank_no, id, temp FROM entries WHERE next_seq IS NOT NULL
"""


def top_two_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of each sensor's top two temperatures, computed by a user-defined table aggregate."""
    changelog_df = replay_job(
        spark,
        data_dir,
        jobs.publish_aggregate_changes,
        aggregate=recipes.TOP_TWO_TEMPERATURES,
    )
    return changelog_df.select("seq", "is_add", "rank_no", "id", "temp")


def top_two_changelog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the output of :func:`top_two_changelog` from stored readings without Python UDFs."""
    return top_changelog(load_valid_readings(spark, data_dir), 2).withColumnRenamed(
        "temperature", "temp"
    )


MEAN_PER_SENSOR_SQL = f"SELECT id, avg(temperature) AS avg_temperature FROM {VALID_READINGS_SQL} GROUP BY id"


def mean_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's overall mean temperature with a user-defined aggregate."""
    return aggregate_by_key(
        load_valid_readings(spark, data_dir), recipes.MEAN_TEMPERATURE
    )


HOT_SENSOR_COUNT_TRACE_SQL = f"""
SELECT *, (sum(delta) OVER (ORDER BY seq))::BIGINT AS hot_sensors
FROM (SELECT seq, id, (temperature > 30)::INT - lag((temperature > 30)::INT, 1, 0) OVER so_far AS delta {_CUMULATIVE_WINDOW_SQL})
WHERE delta <> 0
"""


def hot_sensor_count_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of sensors above 30 degrees each time a streamed reading changes it."""
    return replay_job(spark, data_dir, jobs.trace_hot_sensors).withColumnRenamed(
        "keys_above", "hot_sensors"
    )
