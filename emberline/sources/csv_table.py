"""Headerless CSV files as a named table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from emberline.model import READING_RECORD
from emberline.operators.parsing import get_valid_records, parse_csv
from emberline.sources.files import read_lines, stream_lines


@dataclass(frozen=True)
class CsvTable:
    """A directory of headerless CSV files, one record per line, with an explicit schema."""

    path: str
    schema: str = READING_RECORD

    def parsed(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        """Return every line with its parsed columns and an ``is_good`` validity flag."""
        return parse_csv(
            (stream_lines if streaming else read_lines)(spark, self.path), self.schema
        )

    def declare(
        self, spark: SparkSession, view_name: str, streaming: bool = False
    ) -> DataFrame:
        """Register the valid records as the temporary view ``view_name`` and return them."""
        get_valid_records(self.parsed(spark, streaming)).drop(
            "line"
        ).createOrReplaceTempView(view_name)
        return spark.table(view_name)
