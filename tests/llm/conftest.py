import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def spark(base_session) -> SparkSession:
    """Return an isolated session with few partitions, since the test corpora are small."""
    session = base_session.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 2)
    return session
