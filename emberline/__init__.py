"""Emberline: sensor-stream analytics on PySpark.

``functions``  column expressions: parsing, formatting, hashing, UDFs
``plans``      query patterns that keep ordered, per-key processing parallel under key skew
``operators``  DataFrame transformations shared by batch and streaming jobs
``sources``    tables, text and CSV files, sockets and topics
``sinks``      files, keyed tables, databases, hash stores, document indexes and callbacks
``streaming``  starting, resuming and replaying jobs, and managing their state
``jobs``       runnable streaming and maintenance jobs: source, operators, sinks
``queries``    jobs and reports run against a directory of stored tables
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
