"""Shared helpers for building jobs."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from emberline.background import BackgroundTasks
from emberline.model import SENSOR
from emberline.operators.parsing import get_rejected_records, get_valid_records
from emberline.plans.state import State
from emberline.sinks.base import Batch, Sink
from emberline.streaming.runner import Job, Run, start_batches, start_stateful


def copy_stream(df: DataFrame, output: Sink, *, run: Run) -> Job:
    """Write an append-only stream to a sink."""
    return start_batches(df, output.write, run)


def run_operator(
    df: DataFrame,
    operator: Callable[..., DataFrame],
    output: Sink,
    *,
    run: Run,
    order: Sequence[str] = SENSOR.by_arrival,
    **operator_kwargs,
) -> Job:
    """Stream the output of an operator that takes ``state`` to a sink. Micro-batches must arrive in ``order``."""

    def process_batch(batch_df: DataFrame, batch: Batch, state: State) -> None:
        output.write(operator(batch_df, state=state, **operator_kwargs), batch)

    return start_stateful(df, process_batch, run, order=order)


def write_to_sinks(batch: Batch, *outputs: tuple[Sink, DataFrame]) -> None:
    """Write several outputs of one micro-batch concurrently, each to its own sink."""
    with BackgroundTasks(outputs[0][1].sparkSession) as background:
        for sink, df in outputs:
            background.start(sink.write, df, batch)


def start_validated_stream(
    parsed: DataFrame,
    rejects: Sink,
    handler: Callable[[DataFrame, Batch], None],
    run: Run,
) -> Job:
    """Route each parsed micro-batch's invalid records to ``rejects`` and its valid records to ``handler``."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with run.holding(batch_df):
            _route_records(rejects, handler, batch_df, batch)

    return start_batches(parsed, process_batch, run)


def start_validated_stateful_stream(
    parsed: DataFrame,
    rejects: Sink,
    handler: Callable[[DataFrame, Batch, State], None],
    run: Run,
    **options,
) -> Job:
    """Like :func:`start_validated_stream`, but stateful. ``options`` are passed to ``start_stateful``."""
    return start_stateful(
        parsed, partial(_route_records, rejects, handler), run, costly=True, **options
    )


def transform_records(
    parsed: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output: Sink,
    rejects: Sink,
    run: Run,
) -> Job:
    """Transform each micro-batch's valid records and write them to ``output``. Invalid records go to ``rejects``."""
    return start_validated_stream(
        parsed,
        rejects,
        lambda valid_df, batch: output.write(transform(valid_df), batch),
        run,
    )


def start_rejects_stream(parsed: DataFrame, rejects: Sink, run: Run) -> Job:
    """Write rejected records in a separate query, for jobs whose main query uses a built-in Spark file sink."""
    return copy_stream(get_rejected_records(parsed), rejects, run=run.branch("rejects"))


def _route_records(
    rejects: Sink,
    handler: Callable[..., None],
    parsed: DataFrame,
    batch: Batch,
    *state: State,
) -> None:
    with BackgroundTasks(parsed.sparkSession) as background:
        background.start(rejects.write, get_rejected_records(parsed), batch)
        handler(get_valid_records(parsed), batch, *state)
