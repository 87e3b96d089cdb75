"""Send requests from executors under a cluster-wide rate limit."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, NamedTuple
from urllib.parse import quote_plus

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from worthline.functions.text import redact_api_keys
from worthline.operators.joins import bloom_filter_by_keys
from worthline.operators.rows import keep_first, keep_last

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESPONSE_DDL = "status int, body string, error string, run_ts timestamp_ntz"
_RESPONSE_ARROW_TYPES = {
    "status": pa.int32(),
    "body": pa.string(),
    "error": pa.string(),
    "run_ts": pa.timestamp("us"),
}
_MAX_BUFFERED_RESPONSES = 500


class Response(NamedTuple):
    """The result of a single request."""

    status: int | None = None
    body: str | None = None
    error: str | None = None


SendFunction = Callable[[Mapping[str, Any], float], Response]


@dataclass(frozen=True)
class Transport:
    """A backend for executing requests, such as live HTTP or replay.

    Attributes:
        connect: Called once per task. Yields a function that takes a request row and a timeout.
        prepare: Adds a ``prepared`` column to the requests, if the send function needs one.
    """

    connect: Callable[[], AbstractContextManager[SendFunction]]
    prepare: Callable[[DataFrame], DataFrame] = lambda requests: requests


@dataclass(frozen=True)
class Pacing:
    """Rate limit, timeout and concurrency settings for provider requests.

    Attributes:
        pause_seconds: The minimum interval between any two requests across the cluster.
        lanes: The number of sending tasks, and therefore the maximum number of concurrent requests.
        slack_seconds: How late a request may be sent after its time slot starts. Added to the
            interval.
    """

    pause_seconds: float = 0.25
    timeout_seconds: float = 30.0
    lanes: int = 8
    slack_seconds: float = 0.01

    def __post_init__(self) -> None:
        if self.lanes < 1 or self.slack_seconds <= 0:
            raise ValueError("a pull needs at least one lane and some slack")

    def wait(self, lane: int, now: float) -> float:
        """Return the seconds until a lane's next time slot.

        Slots are assigned round-robin by wall-clock time, so no coordinator is needed and a
        retried task inherits the slots of the previous attempt.
        """
        slot_seconds = self.pause_seconds + self.slack_seconds
        # Look ahead by the slack so that rounding errors cannot assign the same slot twice.
        return self.slack_seconds + (lane * slot_seconds - now - self.slack_seconds) % (
            self.lanes * slot_seconds
        )

    def take_turn(self, lane: int) -> float:
        """Sleep until a lane's next slot and return the current time. Missed slots are skipped."""
        while self.pause_seconds:
            now = time.time()
            time.sleep(delay := self.wait(lane, now))
            if 0 <= (wake_time := time.time()) - now - delay < self.slack_seconds:
                return wake_time
        return time.time()


def http_transport(
    api_key: str | None = None, user_agent: str = "worthline"
) -> Transport:
    """Send GET requests on one HTTP session per task. The API key is added here, never stored."""

    @contextmanager
    def connect() -> Iterator[SendFunction]:
        from requests import RequestException, Session

        def send(request: Mapping[str, Any], timeout: float) -> Response:
            try:
                response = session.get(
                    request["url"], params={"apikey": api_key}, timeout=timeout
                )
            except RequestException as exc:
                message = f"{type(exc).__name__}: {exc}"
                if api_key:
                    message = message.replace(quote_plus(api_key), "***")
                return Response(error=message)
            return Response(response.status_code, response.text)

        with Session() as session:
            session.headers["User-Agent"] = user_agent
            yield send

    return Transport(connect)


def provider_transport(api_key: str | None) -> Transport:
    """Return the provider's HTTP transport. Fail fast without the API key every request needs."""
    if not (api_key and api_key.strip()):
        raise ValueError("a live pull needs the provider's API key")
    return http_transport(api_key)


def replay_transport(
    recorded: DataFrame,
    key: Sequence[str] = ("ticker", "endpoint"),
    order: Sequence[str] = ("run_ts", "response_id"),
    choose: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Transport:
    """Replay the first recorded response for each request, for dry runs that use no API quota.

    Recorded responses are joined to the requests, so there is no limit on their size. A Bloom
    filter drops most unrequested responses before they are compared or shuffled. ``choose`` can
    then filter the candidates for each request further.
    """
    response_struct = struct("status", "body", redact_api_keys("error").alias("error"))

    def send(request: Mapping[str, Any], timeout: float) -> Response:
        return (
            Response(**request["prepared"])
            if request["prepared"]
            else Response(error="no answer")
        )

    def prepare(requests: DataFrame) -> DataFrame:
        candidates = choose(bloom_filter_by_keys(recorded, requests.select(*key)))
        responses = candidates.select(*key, *order, response_struct.alias("prepared"))
        return requests.join(
            keep_first(responses, key, order).drop(*order), list(key), "left"
        )

    return Transport(lambda: nullcontext(send), prepare)


def replay_pages(lists: DataFrame, pages: DataFrame) -> Transport:
    """Replay the latest stored page for each URL, across all lists that share that URL."""
    pages_with_url = pages.join(lists.select("list_id", "url").dropna(), "list_id")
    latest_pages = keep_last(pages_with_url, ["url"], ["fetched_at", "page_id"])
    responses = latest_pages.withColumns(
        {"body": col("html"), "error": lit(None).cast("string")}
    )
    return replay_transport(responses, key=["url"], order=["page_id"])


def send_requests(
    requests: DataFrame, transport: Transport, pacing: Pacing
) -> DataFrame:
    """Send one request per row and add ``status``, ``body``, ``error`` and ``run_ts`` columns.

    Rows need a ``url`` and a ``batch_id``, and must have been passed through ``transport.prepare``.
    Failed requests are not retried and do not stop other requests. Every evaluation of the result
    sends the requests, so write it once and read from the written output.
    """
    schema = requests.drop("prepared").schema.toNullable()
    connect = transport.connect
    columns = schema.names

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane = TaskContext.get().partitionId()
        with connect() as send:
            for batch in batches:
                for start in range(0, batch.num_rows, _MAX_BUFFERED_RESPONSES):
                    chunk = batch.slice(start, _MAX_BUFFERED_RESPONSES)
                    rows = _to_pylist(chunk.to_struct_array())
                    responses = [
                        _send_request(send, request, pacing, lane) for request in rows
                    ]
                    output_batch = chunk.select(columns)
                    for (name, arrow_type), values in zip(
                        _RESPONSE_ARROW_TYPES.items(), zip(*responses)
                    ):
                        output_batch = output_batch.append_column(
                            name, pa.array(values, arrow_type)
                        )
                    yield output_batch

    return (
        requests.repartitionById(
            pacing.lanes, (col("batch_id") % pacing.lanes).cast("int")
        )
        .sortWithinPartitions("batch_id")
        .mapInArrow(send_partition, f"{schema.toDDL()}, {_RESPONSE_DDL}")
    )


def _to_pylist(column: pa.Array) -> list:
    """Like ``to_pylist``, but avoids creating an Arrow scalar per value for common types."""
    arrow_type = column.type
    if pa.types.is_struct(arrow_type) and arrow_type.num_fields:
        names = [field.name for field in arrow_type]
        rows = zip(*map(_to_pylist, column.flatten()))
        validity_mask = column.is_valid().to_numpy(zero_copy_only=False)
        return [
            dict(zip(names, row)) if is_valid else None
            for row, is_valid in zip(rows, validity_mask)
        ]
    if pa.types.is_string(arrow_type) or (
        pa.types.is_integer(arrow_type) and not column.null_count
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _send_request(
    send: SendFunction, request: Mapping[str, Any], pacing: Pacing, lane: int
) -> tuple:
    sent_at = datetime.fromtimestamp(pacing.take_turn(lane), UTC).replace(tzinfo=None)
    try:
        response = send(request, pacing.timeout_seconds)
    except Exception as exc:
        response = Response(error=f"{type(exc).__name__}: {exc}")
    return (*response, sent_at)
