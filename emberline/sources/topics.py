"""Kafka topic sources and consumer group offsets.

Messages use the schema of :data:`emberline.model.TOPIC_MESSAGES`, whether read from a broker or a stored log.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

RESET_POLICIES = ("latest", "earliest")

# Kafka's sentinel values for the latest and earliest offsets of a partition.
_RESET_OFFSETS = {"latest": -1, "earliest": -2}
# The driver holds one offset per partition in memory, so the partition count is capped.
_MAX_PARTITIONS = 100_000


@dataclass(frozen=True)
class Broker:
    """Connection settings for a Kafka cluster. Spark's ``spark-sql-kafka`` package must be on the classpath."""

    servers: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        """Return the settings as options for Spark's Kafka reader and writer."""
        return {
            f"kafka.{key}": value
            for key, value in {
                "bootstrap.servers": self.servers,
                **self.properties,
            }.items()
        }

    def stream(
        self,
        spark: SparkSession,
        topic: str,
        start: str = "latest",
        max_batch_messages: int | None = None,
    ) -> DataFrame:
        """Stream ``topic`` from ``start``, a reset policy or the result of :func:`build_starting_offsets_option`.

        Checkpointed offsets take precedence.
        """
        reader = spark.readStream.format("kafka").options(
            **self.options(), subscribe=topic, startingOffsets=start
        )
        if max_batch_messages is not None:
            reader = reader.option("maxOffsetsPerTrigger", max_batch_messages)
        return from_kafka_records(reader.load())


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records_df.select(
        "topic",
        col("partition").cast("long").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
        col("timestamp").alias("sent_at"),
    )


def filter_by_topic(messages_df: DataFrame, topic: str) -> DataFrame:
    """Return the partition, offset and payload of each message in ``topic``."""
    return messages_df.filter(col("topic") == topic).select(
        "partition_no", "msg_offset", "payload"
    )


def get_committed_offsets(
    offsets_df: DataFrame, group_id: str, topic: str
) -> dict[int, int]:
    """Return a consumer group's next offset for each partition where it has committed one."""
    return _collect_offsets(
        offsets_df.filter((col("group_id") == group_id) & (col("topic") == topic))
    )


def compute_next_offsets(messages_df: DataFrame) -> DataFrame:
    """Compute the next offset to read in each partition: the highest message offset plus one."""
    return messages_df.groupBy("partition_no").agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def resolve_starting_offsets(
    log_df: DataFrame, topic: str, committed: Mapping[int, int], reset_policy: str
) -> dict[int, int]:
    """Return the starting offsets for a stored log. Partitions without a committed offset use ``reset_policy``."""
    _check_policy(reset_policy)
    end_offsets = (
        _collect_offsets(compute_next_offsets(filter_by_topic(log_df, topic)))
        if reset_policy == "latest"
        else {}
    )
    return end_offsets | dict(committed)


def build_starting_offsets_option(
    topic: str, num_partitions: int, committed: Mapping[int, int], reset_policy: str
) -> str:
    """Build the ``startingOffsets`` JSON for :meth:`Broker.stream`.

    Like :func:`resolve_starting_offsets`, except that the broker applies the reset policy.
    """
    _check_policy(reset_policy)
    fallback = _RESET_OFFSETS[reset_policy]
    return json.dumps(
        {
            topic: {
                partition: committed.get(partition, fallback)
                for partition in range(num_partitions)
            }
        }
    )


def create_offsets_table(spark: SparkSession, offsets: Mapping[int, int]) -> DataFrame:
    """Create a DataFrame of partition offsets that is known to be small enough to broadcast."""
    _check_partition_count(len(offsets))
    columns = {"partition_no": list(offsets), "next_offset": list(offsets.values())}
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )
    )


def filter_from_offsets(messages_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's offset in a table from :func:`create_offsets_table`.

    Partitions without an offset keep all their messages.
    """
    joined_df = messages_df.join(broadcast(offsets_df), "partition_no", "left")
    next_offset = col("next_offset")
    return joined_df.filter(
        next_offset.isNull() | (col("msg_offset") >= next_offset)
    ).drop("next_offset")


def _collect_offsets(offsets_df: DataFrame) -> dict[int, int]:
    rows = offsets_df.select("partition_no", "next_offset").take(_MAX_PARTITIONS + 1)
    _check_partition_count(len(rows))
    return dict(map(tuple, rows))


def _check_partition_count(count: int) -> None:
    if count > _MAX_PARTITIONS:
        raise ValueError(f"a topic may have at most {_MAX_PARTITIONS} partitions")


def _check_policy(reset_policy: str) -> None:
    if reset_policy not in RESET_POLICIES:
        raise ValueError(
            f"the reset policy must be one of {RESET_POLICIES}, not {reset_policy!r}"
        )
