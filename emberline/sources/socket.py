"""Streaming source for text lines from a TCP socket."""

from pyspark.sql import DataFrame, SparkSession


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream ``line`` and ``arrived_at`` from a socket, using a single partition to preserve arrival order.

    A socket is not replayable, so persist its lines with :func:`emberline.jobs.ingest.land_lines` before any
    processing that must recover from a restart.
    """
    options = {"host": host, "port": port, "includeTimestamp": True, "numPartitions": 1}
    return (
        spark.readStream.format("socket")
        .options(**options)
        .load()
        .toDF("line", "arrived_at")
    )
