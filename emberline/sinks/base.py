"""The sink interface used by jobs."""

import uuid
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Batch:
    """Identifies a batch of rows. A batch retried after a failure has the same identifier and the same rows."""

    writer: str
    number: int = 0

    @classmethod
    def unique(cls) -> "Batch":
        """Create a unique identifier for a one-off write."""
        return cls(uuid.uuid4().hex)


class Sink(Protocol):
    """A destination that receives a job's output one batch at a time."""

    def write(self, df: DataFrame, batch: Batch) -> None:
        """Write ``df``. For exactly-once results, writing a given batch must be idempotent."""


def rename_by_position(df: DataFrame, schema: str) -> DataFrame:
    """Rename the columns of ``df`` by position to match ``schema``. The column count and types must already match."""
    target_schema = StructType.fromDDL(schema)
    if [dtype for _, dtype in df.dtypes] != [
        field.dataType.simpleString() for field in target_schema
    ]:
        raise ValueError(
            f"cannot insert {df.schema.simpleString()} into a table of {target_schema.simpleString()}"
        )
    return df.toDF(*target_schema.names)
