"""Test that jobs produce the same results when restarted after a stop or a mid-batch failure."""

import json
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from emberline.jobs import archives, ingest, maintenance, topics, traces, windows, words
from emberline.model import GROUP_OFFSETS, SENSOR_LINES, TOPIC_MESSAGES
from emberline.operators import rolling
from emberline.session import MIN_BLOCK_ROWS
from emberline.sources.topics import Broker, resolve_starting_offsets
from emberline.streaming.runner import Run, start_updates
from emberline.streaming.state import SnapshotStore
from tests.compare import assert_same_rows, rows_of
from tests.helpers import (
    FailOnceSink,
    StreamInputFolder,
    make_df,
    make_lines,
    make_readings,
)
from tests.odd_tables import START

parametrize_failure_point = pytest.mark.parametrize(
    "after_writing", [False, True], ids=["before the write", "after the write"]
)


def run_with_failure_and_restart(
    start_job, source, first_batch, second_batch, third_batch
):
    """Run a job that fails on the second batch, then deliver the third batch and restart it."""
    source.deliver(first_batch)
    start_job().wait()
    source.deliver(second_batch)
    with pytest.raises(StreamingQueryException, match="the sink broke down"):
        start_job().wait()
    source.deliver(third_batch)
    start_job().finish()


@parametrize_failure_point
def test_words_are_not_double_counted_after_restart(
    spark, tmp_path, run, table, after_writing
):
    source = StreamInputFolder(spark, tmp_path / "in", SENSOR_LINES)
    counts_table = table("counts", "word")
    start_job = partial(
        words.keep_word_counts,
        source.stream,
        FailOnceSink(counts_table, 1, after_writing),
        run=run,
    )
    run_with_failure_and_restart(
        start_job, source, make_lines("a b"), make_lines("a c"), make_lines("c a")
    )
    assert_same_rows(counts_table.read(spark), [("a", 3), ("b", 1), ("c", 2)])


def test_deduplication_keeps_new_readings_in_retried_batch(spark, tmp_path, run, table):
    source = StreamInputFolder(spark, tmp_path / "in")
    output_table = table("kept")
    rows = make_readings((1, 5), (1, 5), (2, 5), (2, 5), (1, 5))
    start_job = partial(
        ingest.drop_resent,
        source.stream,
        FailOnceSink(output_table, 1, after_writing=False),
        run=run,
    )
    run_with_failure_and_restart(start_job, source, rows[:1], rows[1:3], rows[3:])
    assert_same_rows(output_table.read(spark).select("seq"), [(1,), (3,)])


@pytest.mark.parametrize("cache_input", [True, False])
def test_updates_are_applied_once_regardless_of_read_count(
    spark, tmp_path, run, cache_input
):
    source = StreamInputFolder(spark, tmp_path / "in")
    reads = []

    def read_batch_repeatedly(counts_df, batch):
        reads.extend(
            (counts_df.is_cached, rows_of(counts_df)) for _ in range(batch.number)
        )

    for row in make_readings((1, 1), (2, 2), (3, 3)):
        source.deliver([row])
        counts_df = source.stream.groupBy("id").count()
        start_updates(
            counts_df, read_batch_repeatedly, replace(run, cache_input=cache_input)
        ).wait()
    assert reads == [(cache_input, [("a", count)]) for count in (2, 3, 3)]
    assert not list((tmp_path / "checkpoint").glob("_work-*"))


def test_retry_of_uncommitted_batch_starts_from_previous_snapshot(spark, tmp_path):
    def compute_total(batch_id, rows):
        with SnapshotStore(str(tmp_path)).for_batch(spark, batch_id) as state:
            return rows_of(rolling.rolling_sum(make_df(spark, rows), state=state))[0][
                -1
            ]

    batch_0, batch_1, batch_2 = ([row] for row in make_readings((0, 1), (0, 2), (0, 4)))
    assert [
        compute_total(0, batch_0),
        compute_total(1, batch_1),
        compute_total(1, batch_1),
        compute_total(2, batch_2),
    ] == [1, 3, 3, 7]


def test_job_deletes_only_snapshots_from_current_run(spark, tmp_path):
    previous_store = SnapshotStore(str(tmp_path))
    current_store = SnapshotStore(str(tmp_path))
    for batch_id in range(5):
        with (current_store if batch_id else previous_store).for_batch(
            spark, batch_id
        ) as state:
            state.keep_number(batch_id)
    assert sorted(path.name for path in (tmp_path / "carried").iterdir()) == [
        "after-0",
        "after-3",
        "after-4",
    ]
    assert maintenance.list_expired_snapshots(spark, str(tmp_path)) == [
        str(tmp_path / "carried" / "after-0")
    ]


def test_missing_snapshot_raises_instead_of_resetting_state(spark, tmp_path):
    with pytest.raises(FileNotFoundError), SnapshotStore(str(tmp_path)).for_batch(
        spark, 3
    ):
        pass


def test_two_operators_cannot_share_a_state_slot(spark, tmp_path):
    readings_df = make_df(spark, make_readings((0, 1)))
    with pytest.raises(ValueError, match="state slot"), SnapshotStore(
        str(tmp_path)
    ).for_batch(spark, 0) as state:
        rolling.rolling_sum(readings_df, state=state)
        rolling.rolling_mean(readings_df, state=state)


def test_finish_is_idempotent_and_rejects_further_input(spark, tmp_path, run, table):
    source = StreamInputFolder(spark, tmp_path / "in")
    means_table = table("means")
    start_job = partial(
        windows.publish_window_means, source.stream, means_table, run=run
    )
    source.deliver(make_readings((1, 2), (2, 4)))
    start_job().wait()
    assert means_table.read(spark).isEmpty()
    start_job().finish()
    start_job().finish()
    assert_same_rows(means_table.read(spark), [("a", 10, 2, 3.0)])
    source.deliver(make_readings((3, 9), first_seq=3))
    with pytest.raises(StreamingQueryException, match="finished"):
        start_job().wait()


def test_running_job_picks_up_new_files(spark, tmp_path, run, table):
    source = StreamInputFolder(spark, tmp_path / "in")
    output_table = table("out")
    rows = make_readings((0, 3), (0, 1), (0, 2))
    job = traces.trace_minimum(
        source.stream, output_table, run=Run(run.checkpoint, every="100 milliseconds")
    )
    for row in rows:
        source.deliver([row])
        job.queries[0].processAllAvailable()
    job.finish()
    assert_same_rows(
        output_table.read(spark).select("seq", "min_temperature"),
        [(1, 3.0), (2, 1.0), (3, 1.0)],
    )


def test_active_sensor_counts_include_readings_arriving_hours_late(
    spark, tmp_path, run, table
):
    source = StreamInputFolder(spark, tmp_path / "in")
    counts_table = table("counts", "size_s", "start_s")
    for row in make_readings((0, 1), (50_000, 1), (50_001, 1), (1, 1, "b")):
        source.deliver([row])
        windows.keep_active_sensor_counts(source.stream, counts_table, run=run).wait()
    assert_same_rows(
        counts_table.read(spark).filter("size_s = 3600"),
        [(3600, 0, 2, 2), (3600, 46_800, 2, 1)],
    )


def test_stateful_job_reads_source_once(spark, tmp_path, run, table):
    source = StreamInputFolder(spark, tmp_path / "in")
    source.deliver(make_readings((0, 3), (1, 1), (2, 2)))
    job = traces.trace_minimum(source.stream, table("out"), run=run)
    job.wait()
    assert job.queries[0].lastProgress.numInputRows == 3


def test_consumer_group_applies_starting_offsets_once_and_commits_progress(
    spark, tmp_path, run, table
):
    source = StreamInputFolder(spark, tmp_path / "in", TOPIC_MESSAGES)
    texts_table = table("texts")
    offsets_table = table("offsets", "group_id", "topic", "partition_no")
    for batch_offsets, starting_offsets in (([3, 5], {0: 5}), ([8], {0: 100})):
        source.deliver(
            [("sensor", 0, offset, None, b"text", START) for offset in batch_offsets]
        )
        topics.consume_as_group(
            source.stream,
            texts_table,
            offsets_table,
            run=run,
            group="g",
            positions=starting_offsets,
        ).wait()
    assert_same_rows(texts_table.read(spark), [(0, 5, "text"), (0, 8, "text")])
    assert_same_rows(offsets_table.read(spark), [("g", "sensor", 0, 9)])


def test_latest_reset_policy_consumes_messages_appended_after_first_start(
    spark, tmp_path, run, table
):
    source = StreamInputFolder(spark, tmp_path / "in", TOPIC_MESSAGES)
    texts_table = table("texts")
    offsets_table = table("offsets", "group_id", "topic", "partition_no")
    messages = [
        ("sensor", partition, offset, None, b"text", START)
        for partition, offset in ((0, 3), (0, 4), (1, 0))
    ]
    for new_messages, topic_log in (
        (messages[:1], messages[:1]),
        (messages[1:], messages),
    ):
        source.deliver(new_messages)
        starting_offsets = resolve_starting_offsets(
            make_df(spark, topic_log, TOPIC_MESSAGES.schema), "sensor", {}, "latest"
        )
        topics.consume_as_group(
            source.stream,
            texts_table,
            offsets_table,
            run=run,
            group="g",
            positions=starting_offsets,
        ).wait()
    assert_same_rows(texts_table.read(spark), [(0, 4, "text"), (1, 0, "text")])


def test_offsets_must_increase_within_but_not_across_partitions(
    spark, tmp_path, run, table
):
    source = StreamInputFolder(spark, tmp_path / "in", TOPIC_MESSAGES)

    def process_message(partition, offset):
        source.deliver([("sensor", partition, offset, None, b"a,1,1", START)])
        topics.publish_topic_alerts(
            source.stream, table("alerts"), table("rejects"), run=run
        ).wait()

    process_message(0, 9)
    process_message(1, 2)
    with pytest.raises(
        StreamingQueryException,
        match="msg_offset 5 of partition_no 0, but 9 has been processed",
    ):
        process_message(0, 5)


def test_each_raw_line_is_routed_to_a_session_or_one_side_output(
    spark, tmp_path, run, table
):
    source = StreamInputFolder(spark, tmp_path / "in", SENSOR_LINES)
    means_table = table("means", "id", "end_s")
    parsed_table, too_late_table, rejects_table = map(
        table, ("parsed", "too_late", "rejects")
    )
    lines = make_lines("a,1,10", "broken", "a,64,0", "a,2,20", "b,65,5", "a,-9,7")
    sinks = (
        FailOnceSink(means_table, 1, after_writing=True),
        parsed_table,
        too_late_table,
        rejects_table,
    )
    start_job = partial(
        windows.keep_session_means_from_lines, source.stream, *sinks, run=run
    )
    run_with_failure_and_restart(start_job, source, lines[:1], lines[1:5], lines[5:])
    assert_same_rows(
        means_table.read(spark), [("a", 1, 3, 2, 15.0), ("b", 65, 66, 1, 5.0)]
    )
    assert_same_rows(rejects_table.read(spark), lines[1:3])
    assert_same_rows(too_late_table.read(spark).select("seq"), [(6,)])
    assert (
        parsed_table.read(spark).dtypes == make_df(spark, []).dtypes
        and parsed_table.read(spark).count() == 4
    )


def test_consumer_group_seeks_to_stored_offsets_on_broker(spark, tmp_path, run, table):
    source = StreamInputFolder(spark, tmp_path / "in", TOPIC_MESSAGES)
    texts_table = table("texts")
    requested_offsets = []

    class FakeBroker(Broker):
        def stream(self, spark, topic, start):
            requested_offsets.append(json.loads(start))
            return source.stream

    source.deliver([("sensor", 1, 40, None, b"text", START)])
    stored_offsets_df = make_df(
        spark, [("g", "sensor", 1, 40), ("other", "sensor", 0, 7)], GROUP_OFFSETS.schema
    )
    offsets_table = table("offsets", "group_id", "topic", "partition_no")
    topics.resume_consumer_group(
        spark,
        FakeBroker("unused"),
        stored_offsets_df,
        texts_table,
        offsets_table,
        run=run,
        group="g",
        partitions=2,
    ).wait()
    assert requested_offsets == [{"sensor": {"0": -1, "1": 40}}]
    assert_same_rows(texts_table.read(spark), [(1, 40, "text")])


def test_lines_are_numbered_by_file_name_and_position_regardless_of_input_splits(
    spark, tmp_path, run, table
):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 40)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    spark.conf.set(MIN_BLOCK_ROWS, 2)
    input_dir = tmp_path / "logs"
    landing_table = table("landed")
    expected_lines = []
    input_dir.mkdir()
    for line_counts in ({"b": 3, "c": 0, "d": 70, "e": 1}, {"f": 0}, {"a": 20}):
        for name, line_count in line_counts.items():
            lines = [f"{name}{index}" * (index % 3) for index in range(line_count)]
            (input_dir / f"{name}.log").write_text(
                "".join(f"{line}\n" for line in lines)
            )
            expected_lines += lines
        ingest.land_files(spark, str(input_dir), landing_table, run=run).wait()
    assert (
        landing_table.read(spark).dtypes
        == make_df(spark, [], SENSOR_LINES.schema).dtypes
    )
    assert_same_rows(
        landing_table.read(spark).select("seq", "line"), enumerate(expected_lines, 1)
    )


def test_ingested_lines_are_numbered_in_order_across_restarts(
    spark, tmp_path, run, table
):
    source = StreamInputFolder(spark, tmp_path / "in", SENSOR_LINES)
    landing_table = table("landed")
    for lines in ("cab", "ed"):
        source.deliver(make_lines(*lines))
        ingest.land_lines(source.stream.drop("seq"), landing_table, run=run).wait()
    assert_same_rows(
        landing_table.read(spark).select("seq", "line"), enumerate("cabed", 1)
    )


def test_readers_see_only_committed_files_and_files_roll_at_row_limit(
    spark, tmp_path, run
):
    source = StreamInputFolder(spark, tmp_path / "in")
    output_dir = tmp_path / "text"
    source.deliver(make_readings(*[(n, n) for n in range(5)]))
    archives.write_rolling_text(
        source.stream, str(output_dir), run=run, max_file_rows=2
    ).wait()
    assert sorted(
        len(path.read_text().splitlines()) for path in output_dir.glob("part-*")
    ) == [1, 2, 2]
    (output_dir / "part-of-a-failed-task.txt").write_text("half a line")
    assert spark.read.text(str(output_dir)).count() == 5
