"""Tests for user-defined mappers, rules, reducers and aggregates in batch and streaming mode."""

import uuid
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from emberline.jobs.common import copy_stream
from emberline.model import Fields
from emberline.operators import changelog, custom, recipes, rolling
from emberline.operators.latest import first_occurrences
from emberline.operators.routing import (
    union_streams,
    filter_by_tags,
    tag_high_low,
    filter_by_id_prefix,
)
from emberline.operators.windows import aggregate_count_windows, minimum_and_last_time
from emberline.plans.state import NO_STATE
from emberline.session import MIN_BLOCK_ROWS
from emberline.sinks.tables import AppendTable
from emberline.streaming.runner import Run
from tests import brute_force, odd_tables
from tests.compare import assert_same_rows
from tests.helpers import StreamInputFolder, make_df, run_in_batches, make_readings


def make_logging_mapper(log_dir: Path, should_fail: bool) -> custom.Mapper:
    class LoggingMapper(custom.Mapper):
        reads, emits = ("id",), "double_id BIGINT"

        def open(self):
            self.log = (log_dir / uuid.uuid4().hex).open("w")
            self.log.write("open ")

        def map(self, row):
            if should_fail:
                raise ValueError("cannot map")
            self.log.write("row ")
            return {"double_id": 2 * row["id"]}

        def close(self):
            self.log.write("close")
            self.log.close()

    return LoggingMapper()


def test_mapper_is_opened_once_per_task(spark, tmp_path):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    doubled_df = custom.map_rows(
        spark.range(0, 4, 1, 2), make_logging_mapper(tmp_path, False)
    )
    assert_same_rows(doubled_df, [(0,), (2,), (4,), (6,)])
    assert [log.read_text() for log in tmp_path.iterdir()] == ["open row row close"] * 2


def test_mapper_is_closed_after_failure(spark, tmp_path):
    with pytest.raises(PythonException, match="cannot map"):
        custom.map_rows(
            spark.range(0, 4, 1, 1), make_logging_mapper(tmp_path, True)
        ).collect()
    assert [log.read_text() for log in tmp_path.iterdir()] == ["open close"]


def test_rule_can_emit_multiple_rows_clear_state_and_span_arrow_batches(spark):
    def emit_pairs(row, pending_word):
        return (
            ([], row.word)
            if pending_word is None
            else ([(pending_word + row.word,), (row.word + pending_word,)], None)
        )

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    df = make_df(
        spark,
        [(n, n // 6, word) for n, word in enumerate("abcdefghi")],
        "n BIGINT, part INT, word STRING",
    )
    pairs_df = custom.apply_rule(
        df,
        custom.Rule(emit_pairs, ["word"], "pair STRING"),
        fields=Fields(("part",), "n"),
    )
    assert_same_rows(
        pairs_df,
        [(0, pair) for pair in ("ab", "ba", "cd", "dc", "ef", "fe")]
        + [(1, "gh"), (1, "hg")],
    )


def test_non_associative_reducer_is_not_split(spark):
    spark.conf.set(MIN_BLOCK_ROWS, 1)
    subtract = custom.Reducer(
        lambda acc, row: (acc.temperature - row.temperature,), ("temperature",)
    )
    reduced_df = custom.rolling_reduce(
        make_df(spark, make_readings((0, 10), (0, 1), (0, 2), (0, 3))), subtract
    )
    assert_same_rows(reduced_df.drop("id"), [(1, 10.0), (2, 9.0), (3, 7.0), (4, 4.0)])


def test_keys_do_not_share_a_mutable_accumulator(spark):
    def add_value(acc, value):
        acc.add(value)
        return acc

    def emit_positive_values(acc):
        return [(value,) for value in acc if value > 0]

    distinct = custom.TableAggregate(
        set(), add_value, emit_positive_values, "value DOUBLE"
    )
    rows = make_readings((0, 0), (0, 1), (0, 2, "b"), (0, 3))
    first_output, second_output = run_in_batches(
        spark,
        [rows[:3], rows[3:]],
        partial(custom.aggregate_changelog, aggregate=distinct),
    )
    assert_same_rows(first_output, [(2, True, "a", 1.0), (3, True, "b", 2.0)])
    assert_same_rows(
        second_output, [(4, False, "a", 1.0), (4, True, "a", 1.0), (4, True, "a", 3.0)]
    )


STATEFUL_OPERATORS = {
    "coldest": rolling.rolling_coldest,
    "minimum": rolling.rolling_minimum,
    "sum": rolling.rolling_sum,
    "history": partial(rolling.recent_history, length=1),
    "top": partial(changelog.top_changelog, size=3),
    "keys above": changelog.keys_above_trace,
    "count windows": lambda df, state=NO_STATE: aggregate_count_windows(
        df, 10, minimum_and_last_time(), state=state
    ),
    "reducer": partial(custom.rolling_reduce, reducer=recipes.MIN_WITH_NEXT_TIME),
    "python reducer": partial(
        custom.rolling_reduce, reducer=replace(recipes.MIN_WITH_NEXT_TIME, native=None)
    ),
    "rule": partial(custom.apply_rule, rule=recipes.ONE_DEGREE_DEADBAND),
}


@pytest.mark.parametrize("name", STATEFUL_OPERATORS)
def test_stateful_operator_streaming_output_matches_batch(spark, name):
    rows = brute_force.filter_valid(odd_tables.readings(200))
    expected_df = STATEFUL_OPERATORS[name](make_df(spark, rows))
    spark.conf.set(MIN_BLOCK_ROWS, 4)
    assert_same_rows(
        sum(
            run_in_batches(spark, [rows[:77], rows[77:]], STATEFUL_OPERATORS[name]), []
        ),
        expected_df,
    )


def test_large_block_is_summarized_in_chunks(spark, monkeypatch):
    monkeypatch.setattr("emberline.plans.fold._SUMMARY_ROWS", 7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    spark.conf.set(MIN_BLOCK_ROWS, 30)
    rows = brute_force.filter_valid(odd_tables.readings())
    filtered_df = custom.apply_rule(make_df(spark, rows), recipes.ONE_DEGREE_DEADBAND)
    assert_same_rows(
        filtered_df.select("seq", "id", "temperature", "held_back"),
        brute_force.deadband(rows),
    )


RECIPES = {
    "mean": (custom.aggregate_by_key, recipes.MEAN_TEMPERATURE),
    "mean changes": (custom.aggregate_changelog, recipes.MEAN_TEMPERATURE),
    "top two": (custom.aggregate_by_key, recipes.TOP_TWO_TEMPERATURES),
    "top two changes": (custom.aggregate_changelog, recipes.TOP_TWO_TEMPERATURES),
    "reducer": (custom.rolling_reduce, recipes.MIN_WITH_NEXT_TIME),
}


@pytest.mark.parametrize("name", RECIPES)
def test_native_implementation_matches_python_and_avoids_udfs(any_blocks, name, capsys):
    (operator, recipe), df = RECIPES[name], make_df(
        any_blocks, brute_force.filter_valid(odd_tables.readings(200))
    )
    assert_same_rows(operator(df, recipe), operator(df, replace(recipe, native=None)))
    operator(df, recipe).explain()
    assert "InArrow" not in capsys.readouterr().out


@given(
    st.lists(
        st.lists(
            st.sampled_from([0.0] * 9 + [0.5, 1.0, 1.1, -0.7, 3.0]),
            min_size=1,
            max_size=90,
        ),
        max_size=4,
    )
)
def test_vectorized_deadband_matches_row_wise_rule(batches):
    state = None
    for values in batches:
        columns = {"seq": np.arange(len(values)), "temperature": np.array(values)}
        vectorized_state, vectorized_output = recipes.ONE_DEGREE_DEADBAND.run(
            state, columns
        )
        state, row_wise_output = custom.Rule.run(
            recipes.ONE_DEGREE_DEADBAND, state, columns
        )
        assert (vectorized_state, list(zip(*vectorized_output))) == (
            state,
            list(zip(*row_wise_output)),
        )


STATELESS_OPERATORS = {
    "prefix": lambda df: filter_by_id_prefix(df, "sensor_1"),
    "tags": lambda df: union_streams(
        filter_by_tags(tag_high_low(df), "low"),
        filter_by_tags(tag_high_low(df), "high", "low"),
    ),
    "mapper": lambda df: custom.map_rows(df, recipes.TemperatureLabel()),
}


@pytest.mark.parametrize("name", STATELESS_OPERATORS)
def test_stateless_operator_streaming_output_matches_batch(spark, tmp_path, name):
    rows = odd_tables.readings(200)
    source = StreamInputFolder(spark, tmp_path / "in")
    sink = AppendTable(str(tmp_path / "out"))
    source.deliver(rows)
    copy_stream(
        STATELESS_OPERATORS[name](source.stream),
        sink,
        run=Run(str(tmp_path / "checkpoint")),
    ).wait()
    assert_same_rows(sink.read(spark), STATELESS_OPERATORS[name](make_df(spark, rows)))


def test_deduplication_is_idempotent(spark):
    dedup_keys = ["id", "epoch_s", "temperature"]
    deduplicated_df = first_occurrences(
        make_df(spark, make_readings((1, 5), (1, 6), (1, 5), (1, 5, "b"))), dedup_keys
    )
    assert_same_rows(
        deduplicated_df, [(1, "a", 1, 5.0), (2, "a", 1, 6.0), (4, "b", 1, 5.0)]
    )
    assert_same_rows(first_occurrences(deduplicated_df, dedup_keys), deduplicated_df)
