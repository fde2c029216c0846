"""Test sinks and connectors. The database is embedded; other clients are fakes that record requests to files."""

import json
import shutil
import uuid
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, struct, to_json
from emberline.jobs import maintenance, routing
from emberline.model import TOPIC_MESSAGES
from emberline.operators.routing import (
    select_sensor_temperatures,
    select_sensor_temperatures_by_sql,
)
from emberline.sinks.base import Batch
from emberline.sinks.callbacks import ConsoleSink
from emberline.sinks.documents import DocumentIndexSink, as_documents
from emberline.sinks.files import export_csv, insert_into_csv, read_csv_export
from emberline.sinks.tables import AppendTable, KeyedTable
from emberline.sinks.topics import as_messages
from emberline.sources.csv_table import CsvTable
from emberline.sources.socket import stream_socket_lines
from emberline.sources.topics import (
    Broker,
    from_kafka_records,
    build_starting_offsets_option,
)
from emberline.streaming.runner import start_batches
from tests.compare import assert_same_rows
from tests.helpers import make_df
from tests.odd_tables import START

TEMPERATURES_SCHEMA = "id STRING, temperature DOUBLE"


class RecordingClient:
    """Fake data store client that records each request to a file and responds with a fixed status."""

    def __init__(self, base_dir: Path):
        self.folder = base_dir / "requests"
        self.folder.mkdir()

    def client(self, status: int = 201):
        requests_dir = self.folder

        class Client:
            def record(self, request):
                (requests_dir / uuid.uuid4().hex).write_text(json.dumps(request))

            def hset(self, name, *, mapping):
                self.record([name, mapping])

            def bulk(self, *, body):
                self.record(body.decode())
                result = {"status": status} | (
                    {"error": {"type": "made_up"}} if status >= 400 else {}
                )
                return {"errors": status >= 400, "items": [{"index": result}]}

            def close(self):
                pass

        return Client

    def requests(self) -> list:
        return [json.loads(path.read_text()) for path in self.folder.iterdir()]


def test_failed_batch_adds_no_rows_to_parquet_table(spark, tmp_path):
    table = AppendTable(str(tmp_path))
    table.write(spark.range(2), Batch("job", 0))
    with pytest.raises(Exception, match="bad row"):
        table.write(
            spark.range(2, 6, 1, 4).selectExpr(
                "if(id = 5, raise_error('bad row'), id) AS id"
            ),
            Batch("job", 1),
        )
    assert_same_rows(table.read(spark), [(0,), (1,)])


def test_replayed_batch_does_not_overwrite_newer_batch(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ["id"])
    for batch_id, temperature in ((9, 1.0), (10, None), (9, 1.0)):
        table.write(
            make_df(spark, [("a", temperature)], TEMPERATURES_SCHEMA),
            Batch("job", batch_id),
        )
    assert_same_rows(table.read(spark), [("a", None)])


def test_keyed_table_upserts_null_keys_without_shuffling_base(spark, tmp_path, capsys):
    table = KeyedTable(str(tmp_path), ["id"])
    table.write(
        make_df(spark, [(None, 1.0), ("a", 2.0)], TEMPERATURES_SCHEMA), Batch("job", 0)
    )
    table.write(make_df(spark, [(None, 3.0)], TEMPERATURES_SCHEMA), Batch("job", 1))
    assert_same_rows(table.read(spark), [(None, 3.0), ("a", 2.0)])
    table.read(spark).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_directories_superseded_by_compaction_are_safe_to_delete(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ["id"])
    schema = f"{TEMPERATURES_SCHEMA}, is_add BOOLEAN"
    table.write(
        make_df(spark, [("a", 1.0, True), ("b", 2.0, True), ("c", 3.0, True)], schema),
        Batch("my_job", 0),
    )
    table.write(
        make_df(spark, [("a", 4.0, True), ("b", 2.0, False)], schema),
        Batch("my_job", 1),
    )
    superseded_dirs = maintenance.compact_table(spark, table.path, keys="id")
    assert len(superseded_dirs) == 2 and table.compact(spark) == superseded_dirs
    for directory in superseded_dirs:
        shutil.rmtree(directory)
    table.write(make_df(spark, [("c", 5.0, True)], schema), Batch("my_job", 2))
    assert_same_rows(table.read(spark), [("a", 4.0), ("c", 5.0)])


def test_batch_committed_during_compaction_is_preserved(spark, tmp_path):
    class ConcurrentWriteTable(KeyedTable):
        def write(self, df, batch):
            super().write(
                make_df(spark, [("a", 3.0)], TEMPERATURES_SCHEMA), Batch("job", 3)
            )
            super().write(df, batch)

    table = KeyedTable(str(tmp_path), ["id"])
    for batch_id in (1, 2):
        table.write(
            make_df(spark, [("a", float(batch_id))], TEMPERATURES_SCHEMA),
            Batch("job", batch_id),
        )
    ConcurrentWriteTable(table.path, table.keys).compact(spark)
    assert_same_rows(table.read(spark), [("a", 3.0)])


def test_version_tie_keeps_existing_row_after_compaction(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ["id"], "version")
    schema = "id STRING, version BIGINT, doc STRING"
    for batch_id, update in enumerate([(5, "first"), (4, "older"), (5, "equal")]):
        table.write(make_df(spark, [("a", *update)], schema), Batch("job", batch_id))
        table.compact(spark)
    assert_same_rows(table.read(spark), [("a", 5, "first")])


@pytest.mark.parametrize(
    "limit", [{"max_request_documents": 4}, {"max_request_bytes": 200}]
)
def test_bulk_requests_respect_limits_and_include_all_documents(spark, tmp_path, limit):
    recorder = RecordingClient(tmp_path)
    documents_df = as_documents(
        spark.range(0, 10, 1, 1), "sensor", to_json(struct("id")), doc_type="data"
    )
    DocumentIndexSink(recorder.client(), send_types=True, **limit).write(
        documents_df, Batch("job")
    )
    bodies = recorder.requests()
    assert all(
        body.count("\n") <= 8 and len(body) <= limit.get("max_request_bytes", len(body))
        for body in bodies
    )
    bulk_lines = [json.loads(line) for line in "".join(bodies).splitlines()]
    assert bulk_lines[::2] == [{"index": {"_index": "sensor", "_type": "data"}}] * 10
    assert sorted(document["id"] for document in bulk_lines[1::2]) == list(range(10))


def test_non_retryable_index_error_fails_write(spark, tmp_path):
    documents_df = as_documents(spark.range(1), "sensor", lit("{}"))
    with pytest.raises(Exception, match="refused a document"):
        DocumentIndexSink(RecordingClient(tmp_path).client(400)).write(
            documents_df, Batch("job")
        )


def test_only_throttled_documents_are_retried(spark, tmp_path):
    recorder = RecordingClient(tmp_path)

    class ThrottledClient(recorder.client()):
        def bulk(self, *, body):
            accepted_doc, *throttled_docs = body.decode().splitlines()[1::2]
            self.record(accepted_doc)
            results = [{"status": 201}] + [
                {"status": 429, "error": {"type": "made_up"}}
            ] * len(throttled_docs)
            return {
                "errors": bool(throttled_docs),
                "items": [{"index": result} for result in results],
            }

    documents_df = as_documents(
        spark.range(0, 3, 1, 1), "sensor", to_json(struct("id"))
    )
    DocumentIndexSink(ThrottledClient, retry_pauses=(0, 0)).write(
        documents_df, Batch("job")
    )
    assert sorted(json.loads(doc)["id"] for doc in recorder.requests()) == [0, 1, 2]
    with pytest.raises(Exception, match="too busy to take 1 documents"):
        DocumentIndexSink(ThrottledClient, retry_pauses=(0,)).write(
            documents_df, Batch("job")
        )


def test_replacing_export_requires_overwrite_and_keeps_backup(spark, tmp_path):
    path = str(tmp_path / "export")
    old_rows = [("old", 1.0)]
    new_rows = [(None, None), ("", float("nan")), ('"\\,\r\n ', -0.0)]
    assert export_csv(make_df(spark, old_rows, TEMPERATURES_SCHEMA), path) is None
    with pytest.raises(FileExistsError):
        export_csv(make_df(spark, new_rows, TEMPERATURES_SCHEMA), path)
    backup_path = export_csv(
        make_df(spark, new_rows, TEMPERATURES_SCHEMA), path, overwrite=True
    )
    assert_same_rows(read_csv_export(spark, path, TEMPERATURES_SCHEMA), new_rows)
    assert_same_rows(read_csv_export(spark, backup_path, TEMPERATURES_SCHEMA), old_rows)


@pytest.fixture
def csv_table(tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "readings.csv").write_text('a,1,2.5\n"a",2,2.5\nb,3,9\n\na,4\n')
    return CsvTable(str(tmp_path / "csv"))


@pytest.mark.parametrize("by_sql", [False, True])
def test_callback_receives_exactly_the_returned_rows(
    spark, tmp_path, csv_table, by_sql
):
    recorder = RecordingClient(tmp_path)
    rejects_table = AppendTable(str(tmp_path / "rejects"))
    callback = recorder.client()().record
    result = routing.query_csv_table(
        spark, csv_table.path, callback, rejects_table, sensor="a", by_sql=by_sql
    )
    assert_same_rows(result, [("a", 2.5)] * 2)
    assert_same_rows(recorder.requests(), result)
    assert_same_rows(rejects_table.read(spark), [("",), ("a,4",)])


def test_csv_table_supports_streaming_queries_via_dataframe_api_and_sql(
    spark, tmp_path, csv_table, run
):
    api_result_df = select_sensor_temperatures(
        csv_table.declare(spark, "sensor", streaming=True), "b"
    )
    output_table = AppendTable(str(tmp_path / "out"))
    start_batches(
        api_result_df.union(select_sensor_temperatures_by_sql(spark, "sensor", "b")),
        output_table.write,
        run,
    ).wait()
    assert_same_rows(output_table.read(spark), [("b", 9.0)] * 2)


def test_csv_table_rejects_schema_mismatches_and_non_append_queries(
    spark, tmp_path, csv_table, run
):
    readings_df = csv_table.declare(spark, "sensor", streaming=True)
    insert = partial(
        insert_into_csv,
        table=CsvTable(str(tmp_path / "target"), "id STRING, cnt BIGINT"),
        run=run,
    )
    for mismatched_df in (readings_df, readings_df.select("id", "temperature")):
        with pytest.raises(ValueError, match="cannot insert"):
            insert(mismatched_df)
    with pytest.raises(AnalysisException, match="(?i)append"):
        insert(readings_df.groupBy("id").count())


def test_messages_match_spark_kafka_connector_schemas(spark):
    kafka_schema = (
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    )
    kafka_schema += "timestamp TIMESTAMP, timestampType INT"
    messages_df = from_kafka_records(
        make_df(spark, [(b"k", b"v", "sensor", 3, 7, START, 0)], kafka_schema)
    )
    assert messages_df.dtypes == make_df(spark, [], TOPIC_MESSAGES.schema).dtypes
    headers = [
        {"key": "partition_no", "value": b"3"},
        {"key": "msg_offset", "value": b"7"},
    ]
    outgoing = as_messages(messages_df, "out", lit("冷")).toArrow().to_pylist()
    assert outgoing == [{"topic": "out", "value": "冷".encode(), "headers": headers}]


def test_broker_options_use_stored_offsets_and_fall_back_to_reset_policy():
    assert json.loads(
        build_starting_offsets_option("sensor", 3, {1: 40}, "latest")
    ) == {"sensor": {"0": -1, "1": 40, "2": -1}}
    assert json.loads(build_starting_offsets_option("sensor", 1, {}, "earliest")) == {
        "sensor": {"0": -2}
    }
    options = Broker("host:9092", {"acks": "all"}).options()
    assert options == {"kafka.bootstrap.servers": "host:9092", "kafka.acks": "all"}
    with pytest.raises(ValueError, match="reset policy"):
        build_starting_offsets_option("sensor", 1, {}, "none")


def test_socket_stream_is_created_without_connecting(spark):
    stream_df = stream_socket_lines(spark, "sensors.invalid", 9999)
    assert stream_df.isStreaming and stream_df.dtypes == [
        ("line", "string"),
        ("arrived_at", "timestamp"),
    ]


def test_console_sink_prints_every_row_with_label_prefix(spark, capsys):
    ConsoleSink("late").write(
        make_df(spark, [("sensor_1", 2.5)] * 21, TEMPERATURES_SCHEMA), Batch("job", 4)
    )
    assert (
        capsys.readouterr().out.splitlines()
        == ["late> batch 4: id, temperature"] + ["late> sensor_1, 2.5"] * 21
    )
