"""Queries for word and token counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from emberline.jobs import words as jobs
from emberline.model import SENSOR_LINES, TEXT_LINES, Table
from emberline.queries.inputs import write_text_files, replay_job
from emberline.queries.shared_sql import tokens_sql
from emberline.sinks.tables import AppendTable
from emberline.storage import new_scratch_path
from emberline.streaming.replay import Replay

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt FROM (SELECT unnest({tokens_sql("line", " ")}) AS word FROM text_lines) GROUP BY word
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each space-separated word in text files."""
    return _count_tokens_in_files(spark, data_dir, TEXT_LINES, " ").withColumnRenamed(
        "token", "word"
    )


COMMA_TOKEN_COUNT_SQL = f"""
SELECT token, count(*) AS cnt FROM (SELECT unnest({tokens_sql("line", ",")}) AS token FROM sensor_lines) GROUP BY token
"""


def comma_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each comma-separated token in raw sensor files, including malformed lines."""
    return _count_tokens_in_files(spark, data_dir, SENSOR_LINES, ",")


def _count_tokens_in_files(
    spark: SparkSession, data_dir: str, table: Table, separator: str
) -> DataFrame:
    sink = AppendTable(new_scratch_path(spark, "counts").path)
    jobs.count_file_tokens(
        spark, write_text_files(spark, data_dir, table), sink, separator=separator
    )
    return sink.read(spark)


STREAM_WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest count emitted for each word in a text stream."""
    replay = Replay(spark, data_dir)
    sink = replay.keyed_table("counts", "word")
    replay.play(jobs.keep_word_counts, replay.stream(TEXT_LINES), sink)
    return sink.read(spark)


STREAM_TOKEN_RUNNING_COUNT_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY token ORDER BY seq, pos) AS cnt
FROM (SELECT seq, generate_subscripts(tokens, 1)::INT AS pos, unnest(tokens) AS token
      FROM (SELECT seq, {tokens_sql("line", ",")} AS tokens FROM sensor_lines))
"""


def stream_token_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token in a line stream with its running count."""
    return replay_job(spark, data_dir, jobs.trace_token_counts, SENSOR_LINES)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.1% of a text stream, using fixed-size state."""
    replay = Replay(spark, data_dir)
    sink = replay.keyed_table("lists", "share")
    replay.play(jobs.keep_frequent_words, replay.stream(TEXT_LINES), sink)
    return sink.read(spark).select(inline("words"))
