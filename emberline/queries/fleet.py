"""Reports and models across all sensors in the fleet."""

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs.windows import keep_active_sensor_counts
from emberline.model import READINGS
from emberline.operators.baselines import compute_clipped_baselines
from emberline.operators.clusters import cluster_keys
from emberline.operators.ranking import get_top_keys_per_window, get_top_values
from emberline.operators.reports import build_health_report, compute_approx_quantiles
from emberline.operators.trends import fit_linear_trend, forecast_held_out
from emberline.operators.windows import START, TimeWindows
from emberline.queries.inputs import load_valid_readings
from emberline.queries.shared_sql import VALID_READINGS_SQL, floor_sql
from emberline.sources.files import read_table
from emberline.streaming.replay import Replay

SENSOR_HEALTH_REPORT_SQL = f"""
WITH traced AS (
  SELECT *, epoch_s < max(epoch_s) OVER so_far AS behind, abs(temperature - lag(temperature) OVER so_far) > 10 AS jumped
  FROM {VALID_READINGS_SQL} WINDOW so_far AS (PARTITION BY id ORDER BY seq))
SELECT id, count(*) AS cnt, count(*) - count(temperature) AS invalid_cnt, count(*) FILTER (behind) AS out_of_order_cnt,
       count(*) FILTER (temperature > 30) AS high_cnt, count(*) FILTER (jumped) AS jump_cnt,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS avg_temperature,
       arg_max(temperature, seq) AS last_temperature
FROM (SELECT seq, id FROM readings WHERE id IS NOT NULL) LEFT JOIN traced USING (seq, id)
GROUP BY id
"""


def sensor_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each sensor's total, invalid and out-of-order reading counts, alert counts and temperature range."""
    return build_health_report(read_table(spark, folder, READINGS))


TOP_TWO_PER_SENSOR_SQL = f"""
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY temperature DESC))::INT AS rank_no, temperature AS temp
FROM {VALID_READINGS_SQL} QUALIFY rank_no <= 2
"""


def top_two_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sensor's two highest stored temperatures."""
    return get_top_values(load_valid_readings(spark, folder), 2).withColumnRenamed(
        "temperature", "temp"
    )


HOTTEST_SENSORS_PER_WINDOW_SQL = f"""
SELECT start_s, (row_number() OVER (PARTITION BY start_s ORDER BY temperature DESC, seq))::INT AS rank_no, id,
       temperature AS peak
FROM (SELECT *, {floor_sql("epoch_s", 15)} AS start_s FROM {VALID_READINGS_SQL}
      QUALIFY row_number() OVER (PARTITION BY start_s, id ORDER BY temperature DESC, seq) = 1)
QUALIFY rank_no <= 2
"""


def hottest_sensors_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top two sensors by peak temperature in each 15-second window."""
    return get_top_keys_per_window(
        load_valid_readings(spark, folder), TimeWindows(15), 2
    )


def approx_active_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and approximate distinct sensor count for each minute and hour of a stream."""
    replay = Replay(spark, folder)
    counts = replay.keyed_table("counts", "size_s", START)
    replay.play(keep_active_sensor_counts, replay.stream(READINGS), counts)
    return counts.read(spark)


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sensor's approximate median and upper percentiles, for choosing alert thresholds."""
    return compute_approx_quantiles(load_valid_readings(spark, folder))


def clipped_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sensor's baseline temperature by repeating 3-sigma clipping until no outliers remain."""
    return compute_clipped_baselines(load_valid_readings(spark, folder), 3.0)


def sensor_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group sensors into four clusters by the level and spread of their temperatures."""
    return cluster_keys(load_valid_readings(spark, folder), 4)


TEMPERATURE_DRIFT_MODEL_SQL = f"""
SELECT id, count(*) AS cnt, if(max(x) > 0, regr_slope(temperature, x), NULL) AS slope,
       if(max(x) > 0, regr_intercept(temperature, x), avg(temperature)) AS intercept
FROM (SELECT *, (epoch_us(arrived_at) - min(epoch_us(arrived_at)) OVER (PARTITION BY id)) / 3.6e9 AS x
      FROM {VALID_READINGS_SQL})
GROUP BY id
"""


def temperature_drift_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each sensor's linear trend in degrees per hour to detect drift too slow to trigger alerts."""
    return fit_linear_trend(load_valid_readings(spark, folder))


def next_temperature_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the last fifth of each sensor's readings using a model fitted on the rest."""
    return forecast_held_out(load_valid_readings(spark, folder), hold_out_one_in=5)
