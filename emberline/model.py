"""The data model: table schemas and the column mappings used by operators."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Fields:
    """Column names that an operator uses, so that it can run on any keyed time series.

    ``order`` is the arrival order: non-null and unique within a key. ``time`` is an integer timestamp, and every
    duration passed to an operator uses the same unit. To key by an expression, add it as a column first.
    """

    keys: tuple[str, ...] = ("id",)
    order: str = "seq"
    time: str = "epoch_s"
    value: str = "temperature"

    @property
    def by_arrival(self) -> tuple[str]:
        """Sort columns that order a key's rows by arrival."""
        return (self.order,)

    @property
    def by_time(self) -> tuple[str, str]:
        """Sort columns that order a key's rows by time, breaking ties by arrival."""
        return (self.time, self.order)


SENSOR = Fields()
# The same readings by arrival time at the receiver, in epoch milliseconds.
ARRIVAL_CLOCK = Fields(time="arrived_ms")


@dataclass(frozen=True)
class Table:
    """A table definition: name, declared schema and optional arrival-order column."""

    name: str
    schema: str
    order: str | None = None


READINGS = Table(
    "readings",
    "seq BIGINT, id STRING, epoch_s BIGINT, temperature DOUBLE, arrived_at TIMESTAMP",
    "seq",
)
FEED_READINGS = Table(
    "feed_readings",
    "seq BIGINT, id STRING, epoch_ms BIGINT, temperature DOUBLE, arrived_at TIMESTAMP",
    "seq",
)
SENSOR_LINES = Table(
    "sensor_lines", "seq BIGINT, line STRING, arrived_at TIMESTAMP", "seq"
)
TEXT_LINES = Table("text_lines", "seq BIGINT, line STRING", "seq")
TOPIC_MESSAGES = Table(
    "topic_messages",
    "topic STRING, partition_no BIGINT, msg_offset BIGINT, msg_key BINARY, payload BINARY, sent_at TIMESTAMP",
    "msg_offset",
)
GROUP_OFFSETS = Table(
    "group_offsets",
    "group_id STRING, topic STRING, partition_no BIGINT, next_offset BIGINT",
)
SENSOR_TEMP = Table("sensor_temp", "id STRING, temperature DOUBLE")
SENSOR_DOCS = Table(
    "sensor_docs",
    "doc_id STRING, doc_version BIGINT, doc STRUCT<sensor_id: STRING, temp: STRING, ts: STRING>",
)
TIME_TEXTS = Table("time_texts", "epoch_text STRING, date_text STRING, layout STRING")
EVENTS = Table(
    "events",
    "event_id BIGINT, user_id BIGINT, event_type STRING, value DOUBLE",
    "event_id",
)

# Schema of a single reading in text lines, CSV records and message payloads.
READING_RECORD = "id STRING, epoch_s BIGINT, temperature DOUBLE"

# Thresholds, in degrees, for a high reading and for a jump between consecutive readings.
HIGH_TEMPERATURE = 30.0
JUMP_DEGREES = 10.0
# Maximum seconds a sensor's clock may run ahead of the receiver's before its line is rejected.
MAX_CLOCK_LEAD = 60
