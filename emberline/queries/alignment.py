"""Time series alignment queries: as-of joins and resampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from emberline.jobs.alignment import cross_check_feed
from emberline.model import FEED_READINGS, READINGS
from emberline.operators.alignment import resample
from emberline.queries.inputs import load_valid_readings
from emberline.queries.shared_sql import VALID_READINGS_SQL
from emberline.streaming.replay import Replay

FEED_CROSS_CHECK_SQL = f"""
SELECT feed.seq, feed.id, feed.temperature, partner_seq, partner_temperature, feed.clock - partner.clock AS age_ms,
       if(isfinite(feed.temperature), abs(feed.temperature - partner_temperature) > 10, NULL) AS disagrees
FROM (SELECT seq, id, temperature, epoch_ms(arrived_at) AS clock FROM feed_readings) AS feed
ASOF LEFT JOIN (
  SELECT id, epoch_ms(arrived_at) AS clock, max(seq) AS partner_seq, arg_max(temperature, seq) AS partner_temperature
  FROM {VALID_READINGS_SQL} GROUP BY ALL) AS partner
ON feed.id = partner.id AND feed.clock >= partner.clock
"""


def feed_cross_check(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join the fast feed to each sensor's latest regular reading and flag differences over 10 degrees."""
    replay = Replay(spark, folder)
    feed, readings = (
        replay.stream(table, unix_millis("arrived_at"))
        for table in (FEED_READINGS, READINGS)
    )
    sink = replay.table("checked")
    replay.play(cross_check_feed, feed, readings, sink)
    return sink.read(spark)


RESAMPLED_TEMPERATURES_SQL = f"""
WITH points AS (
  SELECT id, epoch_s::HUGEINT AS here, arg_max(temperature, seq) AS level FROM {VALID_READINGS_SQL} GROUP BY ALL),
stretches AS (
  SELECT *, lead(here) OVER onward - here AS gap, lead(level) OVER onward - level AS rise
  FROM points WINDOW onward AS (PARTITION BY id ORDER BY here))
SELECT id, (here + ahead)::BIGINT AS grid_s, if(ahead = 0, level, level + rise * ahead / gap) AS temperature,
       ahead > 0 AS is_interpolated
FROM (SELECT *, unnest(range(if(gap <= 60, gap, 1)::BIGINT)) AS ahead FROM stretches) WHERE (here + ahead) % 10 = 0
"""


def resampled_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each sensor's stored temperatures to a ten-second grid, linearly interpolating gaps up to a minute."""
    return resample(
        load_valid_readings(spark, folder), step=10, max_gap=60
    ).withColumnRenamed("grid", "grid_s")
