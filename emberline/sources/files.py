"""Batch and streaming readers for Parquet tables and text files."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.types import StructType

from emberline.model import Table
from emberline.storage import SharedPath


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``table`` from ``data_dir``."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream a directory of Parquet files recursively, or read a single file as a stream.

    Order-dependent jobs sort each micro-batch themselves, and fail if data is out of order across micro-batches.
    ``max_batch_bytes`` batches files by modification time, which is safe for any table written with an ``order``.
    """
    reader = spark.readStream.schema(schema)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.option("recursiveFileLookup", True).parquet(
        _resolve_stream_path(spark, path)
    )


def read_parquet_schema(spark: SparkSession, path: str) -> StructType | None:
    """Read the schema of the Parquet files at ``path`` from one footer. Return None if there are no files yet."""
    try:
        return spark.read.option("recursiveFileLookup", True).parquet(path).schema
    except AnalysisException as error:
        # Spark has no dedicated error condition for a file sink directory with no committed files yet.
        if error.getCondition() == "PATH_NOT_FOUND" or "Unable to infer schema" in str(
            error
        ):
            return None
        raise


def require_columns(spark: SparkSession, path: str, table: Table) -> None:
    """Raise if the Parquet files at ``path`` lack a column of ``table``, which Spark would silently read as null."""
    if (file_schema := read_parquet_schema(spark, path)) is not None:
        if missing_cols := [
            name
            for name in StructType.fromDDL(table.schema).names
            if name not in file_schema.names
        ]:
            raise ValueError(
                f"{path} does not hold {table.name}: it has no column {', '.join(missing_cols)}"
            )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files into a single ``line`` column."""
    return spark.read.text(path).toDF("line")


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream text files into a single ``line`` column, monitoring the directory recursively for new files."""
    return stream_file_lines(spark, path).select("line")


def stream_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`stream_lines`, but add each line's ingestion time, source ``file`` and input split byte offset."""
    return spark.readStream.text(
        _resolve_stream_path(spark, path), recursiveFileLookup=True
    ).select(
        col("value").alias("line"),
        current_timestamp().alias("arrived_at"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
    )


def _resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob matching only that file, as file streams require a directory or a glob."""
    if not SharedPath(spark, path).is_file():
        return path
    parent, separator, file_name = path.rpartition("/")
    return f"{parent}{separator}{{{file_name}}}"
