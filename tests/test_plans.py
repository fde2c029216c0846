"""Test that splitting skewed keys balances the workload without changing results."""

import random
from collections import defaultdict
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when
from emberline.operators.custom import apply_rule
from emberline.operators.lateness import (
    LatenessPolicy,
    watermarked_windows,
    window_firings,
)
from emberline.operators.ranking import get_top_values
from emberline.operators.recipes import ONE_DEGREE_DEADBAND
from emberline.operators.watermarks import watermark_trace
from emberline.operators.windows import TimeWindows, count_and_mean
from emberline.plans import measures
from emberline.plans.blocks import BLOCK, plan_blocks
from emberline.plans.lookup import skew_aware_lookup_join
from emberline.plans.running import with_running_measures
from emberline.queries.inputs import load_valid_readings
from emberline.queries.routing import split_select_union
from emberline.queries.traces import mean_per_sensor
from emberline.session import MIN_BLOCK_ROWS
from tests import brute_force, odd_tables
from tests.compare import assert_same_rows, rows_of
from tests.helpers import make_df, run_in_batches, stage_totals


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "heavy_rows", ["seq % 3 = 0", "seq < 100000"], ids=["spread out", "in one burst"]
)
def test_skewed_key_with_constant_timestamp_is_split_evenly(spark, heavy_rows):
    spark.conf.set(MIN_BLOCK_ROWS, 1000)
    skewed_df = (
        spark.range(300_000)
        .toDF("seq")
        .selectExpr("seq", f"if({heavy_rows}, -1, seq % 5000) AS id", "7 AS time")
    )
    block_plan = plan_blocks(skewed_df, ["id"], ["time", "seq"])
    block_sizes_df = block_plan.assign(skewed_df).groupBy("id", BLOCK).count()
    assert block_sizes_df.agg(F.max("count")).first()[0] < 300_000 / 30
    assert block_sizes_df.filter("id >= 0").count() == 5000
    assert len(block_plan.cuts) <= 64


def test_split_rows_are_shuffled_once_into_balanced_partitions(spark, capsys):
    spark.conf.set(MIN_BLOCK_ROWS, 1000)
    skewed_df = (
        spark.range(300_000)
        .toDF("seq")
        .selectExpr("seq", "if(seq % 3 = 0, -1, seq % 5000) AS id")
    )
    running_counts_df = with_running_measures(
        skewed_df, ["id"], ["seq"], {"cnt": measures.count()}
    )
    partition_sizes_df = (
        running_counts_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("cnt"))
    )
    sizes = [size for _, size in rows_of(partition_sizes_df)]
    assert max(sizes) < 1.25 * 300_000 / len(sizes)
    # One exchange shuffles the input rows; the other two shuffle one summary per block.
    assert get_query_plan(running_counts_df, capsys).count(") Exchange") == 3


def test_small_inputs_are_not_split(spark):
    assert not plan_blocks(
        spark.range(1000).selectExpr("1 AS key", "id"), ["key"], ["id"]
    ).split


def all_measures(rows, **options):
    value = col("temperature")
    measures_by_name = {
        "cnt": measures.count(),
        "total": measures.total(value),
        "low": measures.min_value(value),
        "last_high": measures.last_value(when(value > 30, value)),
        "recent": measures.last_n(value, 7),
        "largest": measures.top_n(value, 3),
    }
    running_df = with_running_measures(
        rows, ["id"], ["seq"], measures_by_name, **options
    )
    return running_df.select(
        "seq", *measures_by_name, *map(measures.before, measures_by_name)
    )


def compute_expected_statistics(rows):
    def summarize(values):
        if not values:
            return (None,) * 6
        last_high = next((value for value in reversed(values) if value > 30), None)
        return (
            len(values),
            sum(values),
            min(values),
            last_high,
            values[-7:],
            sorted(values, reverse=True)[:3],
        )

    history = defaultdict(list)
    for row in rows:
        history[row.id].append(row.temperature)
        yield row.seq, *summarize(history[row.id]), *summarize(history[row.id][:-1])


@pytest.fixture
def readings():
    """Return valid readings with the second most frequent key replaced by null."""
    rows = brute_force.filter_valid(odd_tables.readings(300))
    return [row._replace(id=None) if row.id == "sensor_2" else row for row in rows]


def test_running_measures_on_unordered_table(any_blocks, readings):
    shuffled_rows = random.Random(0).sample(readings, len(readings))
    assert_same_rows(
        all_measures(make_df(any_blocks, shuffled_rows)),
        compute_expected_statistics(readings),
    )


def test_running_measures_continue_across_batches(any_blocks, readings):
    outputs = run_in_batches(
        any_blocks, [readings[:1], readings[1:140], [], readings[140:]], all_measures
    )
    assert_same_rows(sum(outputs, []), compute_expected_statistics(readings))


def test_running_total_without_partition_keys(any_blocks):
    running_df = with_running_measures(
        any_blocks.range(200), [], ["id"], {"total": measures.total("id")}
    )
    assert_same_rows(
        running_df.select("id", "total"), [(n, n * (n + 1) // 2) for n in range(200)]
    )


def test_late_data_operators_scan_input_twice_each(spark, data_dir):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    source_df = load_valid_readings(spark, f"{data_dir}/sf0.001")
    readings_df = source_df.mapInArrow(count_scanned_rows, source_df.schema)
    window_args = (TimeWindows(15), count_and_mean(), LatenessPolicy(3, 60))
    for result_df in (
        *watermarked_windows(readings_df, *window_args),
        window_firings(readings_df, *window_args),
    ):
        assert result_df.count()
    assert rows_scanned.value == 2 * 2 * source_df.count()


@pytest.mark.parametrize(
    "query, shuffled_share", [(split_select_union, 0), (mean_per_sensor, 0.05)]
)
def test_query_scans_input_once_and_preaggregates_before_any_shuffle(
    spark, data_dir, query, shuffled_share
):
    input_dir = f"{data_dir}/sf0.01"
    with stage_totals(spark) as metrics:
        query(spark, input_dir).write.format("noop").mode("append").save()
    assert metrics["read"] == len(brute_force.load_readings(input_dir))
    assert metrics["shuffled"] <= shuffled_share * metrics["read"]


def test_lookup_join_preserves_unmatched_and_null_keys(any_blocks):
    input_df = any_blocks.range(300).selectExpr(
        "id", "nullif(if(id < 200, id % 3, id), 2) AS key"
    )
    lookup_df = make_df(
        any_blocks,
        [(0, "heavy"), (250, "light"), (999, "unused")],
        "key BIGINT, label STRING",
    )
    assert_same_rows(
        skew_aware_lookup_join(input_df, lookup_df, ["key"]),
        input_df.join(lookup_df, "key", "left"),
    )


def test_watermark_trace_does_not_shuffle_rows(spark, data_dir, capsys):
    assert "Exchange" not in get_query_plan(
        watermark_trace(load_valid_readings(spark, f"{data_dir}/sf0.001"), 3), capsys
    )


def test_top_values_are_limited_before_shuffle(spark, data_dir, capsys):
    assert "row_number(), 2, Partial" in get_query_plan(
        get_top_values(load_valid_readings(spark, f"{data_dir}/sf0.001")), capsys
    )
