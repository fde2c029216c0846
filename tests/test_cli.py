import random

import pytest
from emberline.endpoints import EndpointContext, Source
from emberline.model import READINGS, TOPIC_MESSAGES
from emberline.sources.topics import Broker


def test_kafka_source_subscribes_to_job_topic(spark, monkeypatch):
    monkeypatch.setattr(
        Broker,
        "stream",
        lambda broker, spark, *subscription: (broker.servers, *subscription),
    )
    context = EndpointContext(spark, max_batch_messages=500, topic="plant")
    assert Source(TOPIC_MESSAGES).open("kafka://a:1?start=earliest", context) == (
        "a:1",
        "plant",
        "earliest",
        500,
    )
    with pytest.raises(ValueError, match="job's own options"):
        Source(TOPIC_MESSAGES).open("kafka://a:1/other", context)
    with pytest.raises(ValueError, match="cannot be read from a topic"):
        Source(READINGS).open("kafka://a:1", context)
