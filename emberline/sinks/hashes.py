"""Sink for Redis-style key-value hashes."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from itertools import islice
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import lit

from emberline.sinks.base import Batch, Sink

HASH_KEYS = ("hash_name", "field")


class HashClient(Protocol):
    """The subset of the Redis client API that the sink uses."""

    def hset(self, name: str, *, mapping: Mapping[str, str]) -> Any: ...

    def close(self) -> None: ...


def as_hash_fields(
    df: DataFrame, hash_name: str, field: Column, value: Column
) -> DataFrame:
    """Convert rows to ``(hash_name, field, field_value)``, the schema that the hash store sink expects."""
    return df.select(
        lit(hash_name).alias("hash_name"),
        field.alias("field"),
        value.alias("field_value"),
    )


@dataclass(frozen=True)
class HashStoreSink(Sink):
    """Sets hash fields from the executors. Each task creates its own client with ``connect``.

    A batch must contain each field at most once, which makes the write idempotent.
    """

    connect: Callable[[], HashClient]
    max_request_fields: int = 1000

    def write(self, df: DataFrame, batch: Batch) -> None:
        df.select(*HASH_KEYS, "field_value").foreachPartition(self._send)

    def _send(self, rows: Iterator[Row]) -> None:
        with closing(self.connect()) as client:
            while chunk := list(islice(rows, self.max_request_fields)):
                hashes = defaultdict(dict)
                for name, field, value in chunk:
                    hashes[name][field] = value
                for name, mapping in hashes.items():
                    client.hset(name, mapping=mapping)
