"""Text, CSV and Parquet file output for downstream systems."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from emberline.functions.times import time_bucket
from emberline.sinks.base import Batch, Sink, rename_by_position
from emberline.sources.csv_table import CsvTable
from emberline.storage import SharedPath, draft_folder
from emberline.streaming.runner import Job, Run

BUCKET = "bucket"

# Use standard quoting and disable trimming so that every string round-trips unchanged.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def stream_to_files(
    rows: DataFrame,
    path: str,
    run: Run,
    file_format: str = "parquet",
    folders_by: Sequence[str] = (),
    max_file_rows: int = 0,
    options: Mapping[str, object] | None = None,
) -> Job:
    """Append a stream to files with exactly-once semantics. Spark rejects streams that update earlier rows.

    Spark readers see only the files listed as committed in the directory's ``_spark_metadata``. Files roll over with
    each micro-batch and at ``max_file_rows``, if set.
    """
    writer = (
        rows.writeStream.format(file_format)
        .outputMode("append")
        .partitionBy(*folders_by)
    )
    return run.start(
        rows.sparkSession,
        writer.options(path=path, maxRecordsPerFile=max_file_rows, **(options or {})),
    )


def read_bucketed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``bucket`` and ``line`` from time-partitioned text files, even if no partitions exist yet."""
    lines_df = spark.read.text(path)
    bucket = col(BUCKET) if BUCKET in lines_df.columns else lit(None)
    return lines_df.select(
        bucket.cast("string").alias(BUCKET), col("value").alias("line")
    )


def insert_into_csv(rows: DataFrame, table: CsvTable, run: Run) -> Job:
    """Append a stream to a CSV table, matching columns by position."""
    return stream_to_files(
        rename_by_position(rows, table.schema),
        table.path,
        run,
        "csv",
        options=_CSV_OPTIONS,
    )


def export_csv(rows: DataFrame, path: str, overwrite: bool = False) -> str | None:
    """Write a table as headerless UTF-8 CSV. Raise an error if the export exists, unless ``overwrite`` is set.

    The new export is fully staged before it replaces the old one, so a failure loses no data. The old export is never
    deleted here: it is moved to a hidden backup path, which is returned for the caller to clean up.
    """
    target = SharedPath(rows.sparkSession, path)
    if target.exists() and not overwrite:
        raise FileExistsError(
            f"{path} already exists; ask for overwriting to replace it"
        )
    with draft_folder(target.parent) as staging:
        rows.write.mode("append").options(**_CSV_OPTIONS).csv(staging.location.path)
        backup = (
            target.parent / f"_replaced-{uuid.uuid4().hex}" if target.exists() else None
        )
        if backup:
            target.rename_to(backup)
        staging.publish(target)
    return backup and backup.path


def read_csv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of :func:`export_csv`, preserving nulls, empty strings and line breaks."""
    # By default a quoted empty string is also read as null. A null marker that never occurs in the data prevents that.
    options = {
        **_CSV_OPTIONS,
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "lineSep": "\n",
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)


@dataclass(frozen=True)
class HourlyArchiveSink(Sink):
    """Writes Parquet partitioned by hour of the ``clock`` column, for jobs that fan out one stream to several sinks.

    Each batch gets a subdirectory in every hourly partition it writes to. A retry adds only the missing ones.
    """

    path: str
    clock: str = "arrived_at"

    def write(self, rows: DataFrame, batch: Batch) -> None:
        root = SharedPath(rows.sparkSession, self.path)
        with draft_folder(root) as staging:
            bucketed_df = rows.withColumn(BUCKET, time_bucket(col(self.clock)))
            bucketed_df.write.mode("append").partitionBy(BUCKET).parquet(
                staging.location.path
            )
            for partition_dir in staging.location.names(f"{BUCKET}=*"):
                target = (
                    root / partition_dir / f"delivery={batch.writer}_{batch.number}"
                )
                if not target.exists():
                    target.parent.make_folder()
                    (staging.location / partition_dir).rename_to(target)
            staging.discard()

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all archived rows using ``schema``, plus the hourly ``bucket`` partition column."""
        return (
            spark.read.schema(f"{schema}, {BUCKET} STRING")
            .parquet(self.path)
            .drop("delivery")
        )
