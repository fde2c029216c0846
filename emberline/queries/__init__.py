"""Queries that run the jobs and reports on a folder of stored tables: ``query(spark, folder)`` returns the result.

Streaming jobs run end to end through a :class:`emberline.streaming.replay.Replay`, and their results are read back from
the sinks. The ``..._SQL`` constant next to a query is the equivalent DuckDB SQL, which the tests use as a reference.
"""

__all__ = [
    "alerts",
    "alignment",
    "archives",
    "fleet",
    "ingest",
    "routing",
    "topics",
    "traces",
    "windows",
    "words",
]
