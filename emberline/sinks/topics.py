"""Sink for publishing messages to Kafka topics."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, map_from_entries, struct

from emberline.sinks.base import Batch, Sink
from emberline.sources.topics import Broker

# Headers that identify the source message of each output, so that consumers can deduplicate.
_ORIGIN = ("partition_no", "msg_offset")


def as_messages(df: DataFrame, topic: str, text: Column) -> DataFrame:
    """Build keyless UTF-8 messages for Spark's Kafka writer, with the source partition and offset as headers."""
    headers = [
        struct(lit(name).alias("key"), _encode_utf8(col(name)).alias("value"))
        for name in _ORIGIN
    ]
    return df.select(
        lit(topic).alias("topic"),
        _encode_utf8(text).alias("value"),
        array(*headers).alias("headers"),
    )


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Decode :func:`as_messages` output into the source partition and offset, ``out_topic`` and ``out_text``."""
    headers = map_from_entries("headers")
    return messages_df.select(
        *[headers[name].cast("string").cast("long").alias(name) for name in _ORIGIN],
        col("topic").alias("out_topic"),
        col("value").cast("string").alias("out_text"),
    )


@dataclass(frozen=True)
class KafkaSink(Sink):
    """Sends messages to a Kafka cluster with at-least-once semantics."""

    broker: Broker

    def write(self, df: DataFrame, batch: Batch) -> None:
        df.write.format("kafka").options(**self.broker.options()).mode("append").save()


def _encode_utf8(value: Column) -> Column:
    return value.cast("string").cast("binary")
