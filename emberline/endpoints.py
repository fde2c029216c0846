"""Resolve command-line addresses to sources and sinks."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any, Protocol
from urllib.parse import parse_qs, parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from emberline.model import TOPIC_MESSAGES, Table
from emberline.sinks.base import Sink
from emberline.sinks.callbacks import ConsoleSink
from emberline.sinks.database import Database, DatabaseTable
from emberline.sinks.documents import BulkClient, DocumentIndexSink
from emberline.sinks.files import HourlyArchiveSink
from emberline.sinks.hashes import HashClient, HashStoreSink
from emberline.sinks.tables import AppendTable, KeyedTable
from emberline.sinks.topics import KafkaSink
from emberline.sources.files import require_columns, read_parquet_schema, stream_parquet
from emberline.sources.topics import Broker

# Supported query-string options, e.g. ``?id_prefix=&send_types=true``. The index rejects empty ids and negative
# versions, and sensors send both, so by default ids get a prefix and versions an offset.
_INDEX_DEFAULTS = {"id_prefix": "id-", "version_offset": 10**12, "send_types": False}
_DATABASE_DEFAULTS = {
    "key_length": DatabaseTable.key_length,
    "max_connections": DatabaseTable.max_connections,
}


@dataclass(frozen=True)
class EndpointContext:
    """Context for opening an endpoint: the session, connection properties, batch limits and the job's topic."""

    spark: SparkSession
    properties: Mapping[str, Mapping[str, str]] = field(
        default_factory=dict, repr=False
    )
    max_batch_bytes: int | None = None
    max_batch_messages: int | None = None
    topic: str | None = None


class Endpoint(Protocol):
    """A job parameter type passed as an address on the command line. Its docstring is the option's help text."""

    def open(self, address: str, context: EndpointContext) -> Any:
        """Return the source, sink or connection for ``address``."""


@dataclass(frozen=True)
class Source(Endpoint):
    """An input: Parquet files or, for a job that reads a topic, ``kafka://servers?start=earliest``."""

    table: Table
    streaming: bool = True

    def open(self, address: str, context: EndpointContext) -> DataFrame:
        parsed_url = urlsplit(address)
        if parsed_url.scheme == "kafka":
            if self.table != TOPIC_MESSAGES:
                raise ValueError(f"{self.table.name} cannot be read from a topic")
            starting_offsets = parse_qs(parsed_url.query).get("start", ["latest"])[0]
            broker = KafkaCluster().open(address, context)
            return broker.stream(
                context.spark,
                context.topic,
                starting_offsets,
                context.max_batch_messages,
            )
        require_columns(context.spark, address, self.table)
        if self.streaming:
            return stream_parquet(
                context.spark, address, self.table.schema, context.max_batch_bytes
            )
        return context.spark.read.schema(self.table.schema).parquet(address)


class GenericParquetSource(Endpoint):
    """A Parquet input with an ``arrived_at`` column, such as readings or the feed. All columns are preserved."""

    def open(self, address: str, context: EndpointContext) -> DataFrame:
        schema = read_parquet_schema(context.spark, address)
        if schema is None:
            raise FileNotFoundError(
                f"{address} has no Parquet file yet that shows its columns"
            )
        return stream_parquet(
            context.spark, address, schema.toDDL(), context.max_batch_bytes
        )


class KafkaCluster(Endpoint):
    """A Kafka cluster, as ``kafka://servers``."""

    def open(self, address: str, context: EndpointContext) -> Broker:
        parsed_url = urlsplit(address)
        if parsed_url.scheme != "kafka" or parsed_url.path.strip("/"):
            raise ValueError(
                "give a cluster as kafka://servers, and its topics with the job's own options"
            )
        return Broker(parsed_url.netloc, context.properties.get("kafka", {}))


@dataclass(frozen=True)
class Target(Endpoint):
    """An output: a directory, ``console:``, ``kafka://servers``, ``jdbc:...#table``, ``redis://...`` or ``https://...``.

    ``keys`` identify a row. With ``upsert``, a row replaces the existing row with the same keys. A directory
    consumed by order-dependent jobs is written sorted by ``order``.
    """

    keys: tuple[str, ...] = ()
    upsert: bool = False
    version: str | None = None
    order: str | None = None

    def open(self, address: str, context: EndpointContext) -> Sink:
        parsed_url = urlsplit(address)
        match parsed_url.scheme:
            case "console":
                return ConsoleSink(parsed_url.path)
            case "kafka":
                return KafkaSink(KafkaCluster().open(address, context))
            case "jdbc":
                return self._database_table(address, context)
            case "redis" | "rediss":
                return HashStoreSink(partial(_redis_client, address))
            case "http" | "https":
                client_factory = partial(
                    _elasticsearch_client, parsed_url._replace(query="").geturl()
                )
                return DocumentIndexSink(
                    client_factory, **_options(parsed_url.query, _INDEX_DEFAULTS)
                )
        return (
            KeyedTable(address, self.keys, self.version)
            if self.upsert
            else AppendTable(address, order=self.order)
        )

    def _database_table(self, address: str, context: EndpointContext) -> DatabaseTable:
        url, _, table_spec = address.rpartition("#")
        if not url:
            raise ValueError("name the table after the JDBC URL, as in jdbc:...#table")
        table_name, _, query = table_spec.partition("?")
        database = Database(url, context.properties.get("jdbc", {}))
        return DatabaseTable(
            database,
            table_name,
            self.keys,
            self.upsert,
            **_options(query, _DATABASE_DEFAULTS),
        )


class Archive(Endpoint):
    """A Parquet output partitioned by arrival hour."""

    def open(self, address: str, context: EndpointContext) -> Sink:
        return HourlyArchiveSink(address)


def _options(query: str, defaults: Mapping[str, Any]) -> dict[str, Any]:
    """Return ``defaults`` with the overrides from a query string applied."""
    overrides = dict(parse_qsl(query, keep_blank_values=True))
    if unknown := sorted(set(overrides) - set(defaults)):
        raise ValueError(
            f"this address takes the options {', '.join(defaults)}, but not {', '.join(unknown)}"
        )
    parsed = {
        name: text if isinstance(defaults[name], str) else json.loads(text)
        for name, text in overrides.items()
    }
    return {**defaults, **parsed}


# Both client libraries are optional dependencies, so they are imported lazily by the tasks that connect.
def _redis_client(url: str) -> HashClient:
    from redis import Redis

    return Redis.from_url(url)


def _elasticsearch_client(url: str) -> BulkClient:
    from elasticsearch import Elasticsearch

    return Elasticsearch(url)
