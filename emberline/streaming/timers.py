"""Processing-time timers backed by Spark's state store. They fire even when no input arrives.

Spark calls Python once per state key, and that overhead would dominate with one key per sensor. Sensors are
therefore hashed into *shards*, several per partition, and each shard's timers are processed together.
"""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, pmod, when, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from emberline.functions.records import format_rising_alert
from emberline.plans.measures import before, last_value
from emberline.plans.running import with_running_measures
from emberline.plans.state import NO_STATE, State
from emberline.session import get_shuffle_partitions
from emberline.streaming.runner import Job

TEMPERATURE_CHANGES_SCHEMA = (
    "id STRING, last_seq BIGINT, fell BOOLEAN, rose_since BOOLEAN, shard BIGINT"
)
RISING, FOLLOW_UP = "rising", "follow_up"

_SHARDS_PER_PARTITION = 16


def summarize_temperature_changes(
    readings: DataFrame, num_shards: int | None = None, state: State = NO_STATE
) -> DataFrame:
    """Return one row per reporting sensor: whether its temperature fell, and whether its last change was a rise.

    Processing time is constant within a micro-batch, so the timers need only this summary, regardless of how many
    readings a sensor sent. ``num_shards`` is fixed when the job first starts and defaults to a multiple of the
    number of shuffle partitions.
    """
    num_shards = num_shards or _SHARDS_PER_PARTITION * get_shuffle_partitions(
        readings.sparkSession
    )
    num_shards = state["shards"].recall_number() or num_shards
    state["shards"].keep_number(num_shards)

    temperature = col("temperature")
    running_df = with_running_measures(
        readings,
        ["id"],
        ["seq"],
        {"_last": last_value(temperature)},
        state=state["last"],
    )
    last_change_is_rise = max_by(
        temperature > before("_last"), when(temperature != before("_last"), col("seq"))
    )
    return running_df.groupBy("id").agg(
        F.max("seq").alias("last_seq"),
        (count_if(temperature < before("_last")) > 0).alias("fell"),
        last_change_is_rise.eqNullSafe(True).alias("rose_since"),
        pmod(xxhash64("id"), num_shards).alias("shard"),
    )


def wall_clock_alerts(
    changes_stream: DataFrame, rising_ms: int, follow_up_ms: int
) -> DataFrame:
    """Return fired timers with their ``kind``, scheduled time (``fire_ms``) and actual firing time (``fired_at_ms``).

    A follow-up is due ``follow_up_ms`` after a sensor reports. A rising alert is due ``rising_ms`` after a temperature
    increase, unless a decrease cancels it first.
    """
    fired_df = changes_stream.groupBy("shard").applyInPandasWithState(
        partial(_advance_shard, rising_ms=rising_ms, follow_up_ms=follow_up_ms),
        outputStructType="id STRING, kind STRING, fire_ms BIGINT, fired_at_ms BIGINT",
        stateStructType="ids ARRAY<STRING>, kinds ARRAY<STRING>, instants ARRAY<BIGINT>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.ProcessingTimeTimeout,
    )
    return fired_df.withColumn(
        "message",
        when(col("kind") == RISING, format_rising_alert(col("id"), rising_ms)),
    )


def stop_after_last_timer(job: Job, max_delay_ms: int) -> None:
    """Drain the job's input, wait for the resulting timers to fire, then stop it. The timer query must be last."""
    *upstream_queries, timer_query = job.queries
    try:
        for query in upstream_queries:
            query.processAllAvailable()
        # The next micro-batch to start sees all remaining input, so no timers are registered after it.
        _await_batch_after(timer_query, datetime.now(UTC))
        recent = timer_query.recentProgress
        last_input_time = max(
            _get_batch_clock_time(progress)
            for progress in recent
            if progress.numInputRows or progress is recent[0]
        )
        _await_batch_after(
            timer_query, last_input_time + timedelta(milliseconds=max_delay_ms)
        )
    finally:
        job.stop()


def _await_batch_after(query: StreamingQuery, cutoff: datetime) -> None:
    """Block until a micro-batch that started after ``cutoff`` has completed."""
    while not query.awaitTermination(0.05):
        progress = query.lastProgress
        if progress and datetime.fromisoformat(progress.timestamp) > cutoff:
            return
    raise RuntimeError("the job was stopped before its timers had fired")


def _get_batch_clock_time(progress: StreamingQueryProgress) -> datetime:
    """Return an upper bound on a micro-batch's processing-time timestamp."""
    overhead_ms = progress.durationMs["triggerExecution"] - progress.durationMs.get(
        "addBatch", 0
    )
    return datetime.fromisoformat(progress.timestamp) + timedelta(
        milliseconds=overhead_ms
    )


class _Timer(NamedTuple):
    id: str
    kind: str
    fire_ms: int


def _advance_shard(
    shard: tuple,
    batches: Iterator[pd.DataFrame],
    state: GroupState,
    *,
    rising_ms: int,
    follow_up_ms: int,
) -> Iterator[pd.DataFrame]:
    """Fire a shard's due timers, apply its temperature changes, and set the state timeout for the next timer."""
    now_ms = state.getCurrentProcessingTimeMs()
    timers = [_Timer(*values) for values in zip(*(state.getOption or ()))]
    # Collect due timers first so that a temperature decrease cannot cancel an alert that is already due.
    due_timers = [timer for timer in timers if timer.fire_ms <= now_ms]
    rising_timers = {
        timer.id: timer
        for timer in timers
        if timer.fire_ms > now_ms and timer.kind == RISING
    }
    follow_up_timers = {
        timer for timer in timers if timer.fire_ms > now_ms and timer.kind == FOLLOW_UP
    }

    if not state.hasTimedOut:
        changes_pdf = pd.concat(batches).sort_values("last_seq")
        for sensor_id, fell, rose_since in zip(
            changes_pdf["id"], changes_pdf["fell"], changes_pdf["rose_since"]
        ):
            if fell:
                rising_timers.pop(sensor_id, None)
            if rose_since:
                rising_timers.setdefault(
                    sensor_id, _Timer(sensor_id, RISING, now_ms + rising_ms)
                )
            follow_up_timers.add(_Timer(sensor_id, FOLLOW_UP, now_ms + follow_up_ms))

    if pending_timers := [*rising_timers.values(), *follow_up_timers]:
        state.update(tuple(map(list, zip(*pending_timers))))
        state.setTimeoutDuration(
            max(1, min(timer.fire_ms for timer in pending_timers) - now_ms)
        )
    else:
        state.remove()
    if due_timers:
        yield pd.DataFrame(due_timers).assign(fired_at_ms=now_ms)
