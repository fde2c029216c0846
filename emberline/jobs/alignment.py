"""Stream-stream join jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from emberline.functions.numbers import differs_by_more_than, is_finite
from emberline.model import ARRIVAL_CLOCK, JUMP_DEGREES
from emberline.operators.alignment import as_of_join, union_as_of_inputs
from emberline.operators.parsing import filter_valid_readings
from emberline.operators.routing import with_arrival_clock
from emberline.plans.state import State
from emberline.sinks.base import Batch, Sink
from emberline.streaming.runner import Job, Run, start_stateful


def cross_check_feed(
    feed: DataFrame,
    readings: DataFrame,
    output: Sink,
    *,
    run: Run,
    threshold: float = JUMP_DEGREES
) -> Job:
    """Compare each high-frequency feed temperature with the sensor's latest regular reading as of its arrival time.

    A feed row is emitted once both streams have advanced past its arrival time, or when the job is finished.
    """

    def process_batch(batch_df: DataFrame, batch: Batch, state: State) -> None:
        temperature = col("temperature")
        matched_reading = col("partner")
        disagrees = when(
            is_finite(temperature),
            differs_by_more_than(
                temperature, matched_reading["temperature"], threshold
            ),
        )
        comparison_df = as_of_join(batch_df, fields=ARRIVAL_CLOCK, state=state).select(
            "seq",
            "id",
            temperature,
            matched_reading["seq"].alias("partner_seq"),
            matched_reading["temperature"].alias("partner_temperature"),
            (col(ARRIVAL_CLOCK.time) - matched_reading[ARRIVAL_CLOCK.time]).alias(
                "age_ms"
            ),
            disagrees.alias("disagrees"),
        )
        output.write(comparison_df, batch)

    combined_df = union_as_of_inputs(
        with_arrival_clock(feed),
        with_arrival_clock(filter_valid_readings(readings)),
        ARRIVAL_CLOCK,
    )
    return start_stateful(combined_df, process_batch, run, order=(), holds_rows=True)
