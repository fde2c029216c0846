"""Word count and token count jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, lit, struct

from emberline.jobs.common import run_operator
from emberline.operators.tokens import (
    count_tokens,
    count_words,
    frequent_words,
    running_token_counts,
)
from emberline.plans.state import State
from emberline.sinks.base import Batch, Sink
from emberline.sources.files import read_lines
from emberline.streaming.runner import Job, Run, start_updates


def count_file_tokens(
    spark: SparkSession, folder: str, output: Sink, *, separator: str = " "
) -> None:
    """Count the tokens in a folder of text files."""
    output.write(count_tokens(read_lines(spark, folder), separator), Batch.unique())


def keep_word_counts(lines: DataFrame, output: Sink, *, run: Run) -> Job:
    """Upsert changed word counts into a sink keyed by ``word``."""
    return start_updates(count_words(lines), output.write, run)


def trace_token_counts(
    lines: DataFrame, output: Sink, *, run: Run, separator: str = ","
) -> Job:
    """Publish a token's running count on each occurrence."""
    return run_operator(
        lines, running_token_counts, output, run=run, separator=separator
    )


def keep_frequent_words(
    lines: DataFrame, output: Sink, *, run: Run, share: float = 0.001
) -> Job:
    """Publish the list of frequent words after each micro-batch, as one row to a sink keyed by ``share``."""

    def aggregate_frequent_words(batch_df: DataFrame, state: State) -> DataFrame:
        words = frequent_words(batch_df, share, state=state)
        return words.agg(
            lit(share).alias("share"), collect_list(struct("*")).alias("words")
        )

    return run_operator(lines, aggregate_frequent_words, output, run=run, order=())
