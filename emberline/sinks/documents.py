"""Sink for document indexes that support the Elasticsearch bulk API."""

import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from http import HTTPStatus
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, concat, lit, struct, to_json, when

from emberline.sinks.base import Batch, Sink

DOCUMENT_KEYS = ("index_name", "doc_id")


class BulkClient(Protocol):
    """The subset of the Elasticsearch client API that the sink uses. The client handles authentication."""

    def bulk(self, *, body: bytes) -> Mapping[str, Any]: ...

    def close(self) -> None: ...


def as_documents(
    df: DataFrame,
    index_name: str,
    doc: Column,
    *,
    doc_type: str | None = None,
    doc_id: Column | None = None,
    version: Column | None = None,
) -> DataFrame:
    """Convert rows to JSON documents in the schema that the index sink expects.

    A document without an id is inserted; one with an id is upserted. If ``version`` is also given, the stored document
    is replaced only by a higher version.
    """
    return df.select(
        lit(index_name).alias("index_name"),
        lit(doc_type).cast("string").alias("doc_type"),
        lit(doc_id).cast("string").alias("doc_id"),
        lit(version).cast("long").alias("doc_version"),
        doc.alias("doc"),
    )


@dataclass(frozen=True)
class DocumentIndexSink(Sink):
    """Sends documents from the executors in size-limited bulk requests, using a client created by ``connect``.

    Writes are idempotent for documents with an id and at-least-once for those without. The server rejects empty ids
    and negative versions; use ``id_prefix`` and ``version_offset`` to avoid them. Enable ``send_types`` for servers
    that still use document types. Throttled documents (HTTP 429) are retried after each backoff delay in
    ``retry_pauses``, in seconds.
    """

    connect: Callable[[], BulkClient]
    max_request_documents: int = 1000
    max_request_bytes: int = 5 * 1024 * 1024
    id_prefix: str = ""
    version_offset: int = 0
    send_types: bool = False
    retry_pauses: tuple[float, ...] = (1, 2, 4, 8, 16, 32)

    def write(self, df: DataFrame, batch: Batch) -> None:
        df.select(self._action()).foreachPartition(self._send)

    def _action(self) -> Column:
        """Build a document's action and source lines for a bulk request. The action line omits null fields."""
        version = col("doc_version")
        metadata = struct(
            col("index_name").alias("_index"),
            when(lit(self.send_types), col("doc_type")).alias("_type"),
            concat(lit(self.id_prefix), "doc_id").alias("_id"),
            (version + self.version_offset).alias("version"),
            when(version.isNotNull(), "external").alias("version_type"),
        )
        return concat(
            to_json(struct(metadata.alias("index"))), lit("\n"), "doc", lit("\n")
        ).cast("binary")

    def _send(self, rows: Iterator[Row]) -> None:
        with closing(self.connect()) as client:
            for request in self._requests(row[0] for row in rows):
                self._deliver(client, request)

    def _requests(self, actions: Iterable[bytes]) -> Iterator[list[bytes]]:
        request, size = [], 0
        for action in actions:
            if request and (
                len(request) == self.max_request_documents
                or size + len(action) > self.max_request_bytes
            ):
                yield request
                request, size = [], 0
            request.append(action)
            size += len(action)
        if request:
            yield request

    def _deliver(self, client: BulkClient, actions: list[bytes]) -> None:
        for delay in (0, *self.retry_pauses):
            time.sleep(delay)
            actions = _get_retryable_actions(
                actions, client.bulk(body=b"".join(actions))
            )
            if not actions:
                return
        raise RuntimeError(
            f"the index stayed too busy to take {len(actions)} documents"
        )


def _get_retryable_actions(
    actions: list[bytes], response: Mapping[str, Any]
) -> list[bytes]:
    """Return the throttled actions. Version conflicts are ignored, as the index has an equal or newer version."""
    if not response["errors"]:
        return []
    results = [item["index"] for item in response["items"]]
    for result in results:
        if "error" in result and result["status"] not in (
            HTTPStatus.CONFLICT,
            HTTPStatus.TOO_MANY_REQUESTS,
        ):
            raise RuntimeError(f"the index refused a document: {result['error']}")
    action_results = zip(actions, results, strict=True)
    return [
        action
        for action, result in action_results
        if result["status"] == HTTPStatus.TOO_MANY_REQUESTS
    ]
