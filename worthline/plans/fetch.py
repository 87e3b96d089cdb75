"""Fetch pages and provider responses, and persist them before parsing.

Requests are sent at least once, since a lost task resends them. Responses are stored exactly once.
Each pull is a single load for its day, extended by each flush, and never reads another day's pulls.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    sha2,
    to_date,
)

from worthline.operators.ordering import with_row_index
from worthline.operators.pages import member_lists, filter_valid_lists
from worthline.operators.quota import (
    get_latest_requests,
    get_logged_requests,
    apply_quota,
)
from worthline.operators.requests import (
    REQUEST_KEY,
    TICKERS_PER_BATCH,
    find_pending_requests,
    count_backfill_periods,
    plan_requests,
    with_periods,
)
from worthline.operators.responses import log_entries, response_outcome, mask_api_keys
from worthline.operators.rows import union_by_name
from worthline.operators.statements import Statements
from worthline.plans.bronze import log_responses
from worthline.schemas.bronze import (
    API_RESPONSES,
    API_RUN_LOG,
    CONSTITUENT_PAGES,
    INDEX_TICKERS,
    PAGE_RESPONSES,
    REQUEST_TURNS,
)
from worthline.schemas.table import Table
from worthline.session import checkpoint, materialize_to_scratch
from worthline.sources.provider import BASE_URL, ENDPOINTS
from worthline.sources.transport import Pacing, Transport, send_requests
from worthline.sources.warehouse import Warehouse

PAGE_ENDPOINT = "constituents"
# A flush's throughput is extrapolated to at most this multiple of its request count.
FLUSH_GROWTH_FACTOR = 4
# Approximate number of pending requests per file in a large pull.
REQUESTS_PER_FILE = 50_000


@dataclass(frozen=True)
class Pull:
    """Configuration for one run of requests. Rerunning with the same day and name resumes the pull.

    Attributes:
        years: Number of past fiscal years to store per company. Each request covers enough periods
            to backfill the oldest missing one; with 0, it covers only the latest period.
        batches_per_save: Number of ticker batches in a group that is flushed together. An
            interruption loses at most one flush: one group, unless ``seconds_per_save`` allows more.
        quota: Maximum number of provider requests for the day, across all pulls. Requests whose
            responses were lost with a task or a flush can't be counted.
        seconds_per_save: Target flush duration. A flush includes extra groups as long as it would
            finish within this time at the previous flush's throughput. With 0, or at the default
            pause, a full pull flushes one group at a time.
    """

    day: date
    name: str = "daily"
    base_url: str = BASE_URL
    years: int = 5
    batch_size: int = TICKERS_PER_BATCH
    batches_per_save: int = 32
    pacing: Pacing = Pacing()
    quota: int | None = None
    seconds_per_save: float = 30.0

    def __post_init__(self) -> None:
        if self.quota is not None and self.quota < len(ENDPOINTS):
            raise ValueError("a quota must cover the requests of at least one ticker")

    @classmethod
    def rehearsal(cls, spark: SparkSession, day: date) -> Pull:
        """Create a config for replaying recorded responses on all cores, without rate limiting."""
        rate_limit = Pacing(
            pause_seconds=0, lanes=spark.sparkContext.defaultParallelism
        )
        return cls(day, "rehearsal", pacing=rate_limit)

    @property
    def run_id(self) -> str:
        return f"{self.day}-{self.name}"

    def plan(self, tickers: DataFrame) -> DataFrame:
        """Plan all five requests for each ticker, assuming no history is stored."""
        return plan_requests(tickers, self.base_url, self.years + 1, self.batch_size)


def fetch_requests(
    warehouse: Warehouse, requests: DataFrame, transport: Transport, pull: Pull
) -> int:
    """Send the planned requests that have no stored response in this pull, and return their count."""
    pending = requests.join(
        read_stored_responses(warehouse, pull), REQUEST_KEY, "left_anti"
    )
    response_id = col("request_no") + warehouse.next_id(API_RESPONSES)
    pending_with_ids = pending.withColumn("response_id", response_id)
    return _send_and_flush(warehouse, API_RESPONSES, pending_with_ids, transport, pull)


def read_stored_responses(
    warehouse: Warehouse, pull: Pull, table: Table = API_RESPONSES
) -> DataFrame:
    """Read the provider responses, or the ``PAGE_RESPONSES``, that a pull has stored so far."""
    return warehouse.read(table, [pull.day]).filter(col("run_id") == pull.run_id)


def read_request_outcomes(warehouse: Warehouse, pull: Pull) -> DataFrame:
    """Read a pull's stored provider and page responses, with the ``outcome`` of each request."""
    responses = read_stored_responses(warehouse, pull).withColumn(
        "outcome", response_outcome()
    )
    return union_by_name([responses, _read_page_responses(warehouse, pull)])


def fetch_pages(
    warehouse: Warehouse, lists: DataFrame, transport: Transport, pull: Pull
) -> None:
    """Request and log each distinct ``url`` once per pull, and store a page per ``list_id``."""
    if warehouse.has_load(CONSTITUENT_PAGES, pull.run_id):
        return
    # Use the URL hash as the join key, since API keys are masked in stored URLs.
    lists_with_urls = lists.dropna(subset="url").withColumn(
        "url_sha256", sha2("url", 256)
    )
    urls = lists_with_urls.select("url", "url_sha256").distinct()
    pending_urls = urls.join(
        _read_page_responses(warehouse, pull), "url_sha256", "left_anti"
    )
    batch_id = floor(col("place") / pull.batch_size)
    requests = with_row_index(pending_urls, ["url"], "place").withColumn(
        "batch_id", batch_id
    )
    _send_and_flush(warehouse, PAGE_RESPONSES, requests, transport, pull)

    def assign_ids(df: DataFrame, table: Table, *order_by: str) -> DataFrame:
        row_id = col("place") + warehouse.next_id(table)
        return with_row_index(df, order_by, "place").withColumn(
            table.numbered_by, row_id
        )

    responses = _read_page_responses(warehouse, pull)
    entries = (
        log_entries(responses).drop("body").withColumn("pull_date", col("fetch_date"))
    )
    page_ids = assign_ids(
        lists_with_urls.select("list_id", "url_sha256"), CONSTITUENT_PAGES, "list_id"
    )
    table_data = {
        API_RUN_LOG: assign_ids(entries, API_RUN_LOG, "url", "url_sha256"),
        CONSTITUENT_PAGES: _responses_to_pages(responses).join(page_ids, "url_sha256"),
    }
    warehouse.load(table_data, pull.run_id)


def pull_day(
    warehouse: Warehouse,
    lists: DataFrame,
    page_transport: Transport,
    api_transport: Transport,
    pull: Pull,
) -> int:
    """Fetch the constituent pages and each ticker's pending data for the day, and log every request.

    Covers stored tickers and those on this pull's valid pages. The responses are processed later
    by the daily load. Returns the number of requests sent to the provider.
    """
    fetch_pages(warehouse, lists, page_transport, pull)
    stored_tickers = warehouse.read(INDEX_TICKERS).select("ticker")
    tickers = checkpoint(
        stored_tickers.union(_read_listed_tickers(warehouse, pull)).distinct()
    )
    return pull_tickers(warehouse, tickers, api_transport, pull)


def pull_tickers(
    warehouse: Warehouse, tickers: DataFrame, transport: Transport, pull: Pull
) -> int:
    """Send and log the day's pending requests for the given distinct tickers. Returns the number sent.

    A request is pending until a success is logged for it that day, so a second pull under another
    name retries only failures. Any remaining quota goes to the least recently sent requests first.
    """
    requests = (_get_requests_within_quota if pull.quota else _get_pending_requests)(
        warehouse, tickers, pull
    )
    if pull.years:
        statements = Statements.of(warehouse.read)
        requests = with_periods(
            requests, count_backfill_periods(statements, pull.day, pull.years)
        )
    sent_count = fetch_requests(warehouse, requests, transport, pull)
    log_responses(warehouse, read_stored_responses(warehouse, pull))
    return sent_count


def update_last_request_dates(warehouse: Warehouse) -> DataFrame:
    """Store and return the date each request was last sent, according to the log.

    The log is read incrementally, unless it has been replaced since the last update.
    """
    label = f"log-{warehouse.version(API_RUN_LOG)}"
    if warehouse.has_load(REQUEST_TURNS, label):
        new_entries = warehouse.read_from(API_RUN_LOG, warehouse.next_id(REQUEST_TURNS))
        request_history = warehouse.read(REQUEST_TURNS).unionByName(
            get_logged_requests(new_entries)
        )
    else:
        request_history = get_logged_requests(warehouse.read(API_RUN_LOG, lineage=True))
    warehouse.replace(
        {REQUEST_TURNS: get_latest_requests(request_history)}, label=label
    )
    return warehouse.read(REQUEST_TURNS)


def _get_pending_requests(
    warehouse: Warehouse, tickers: DataFrame, pull: Pull
) -> DataFrame:
    pending = find_pending_requests(
        tickers, _read_daily_log(warehouse, pull.day), pull.day
    )
    return pull.plan(tickers).join(pending, REQUEST_KEY, "left_semi")


def _get_requests_within_quota(
    warehouse: Warehouse, tickers: DataFrame, pull: Pull
) -> DataFrame:
    # An interrupted pull has consumed quota that isn't reflected in the log yet.
    log_responses(warehouse, warehouse.read(API_RESPONSES, [pull.day]))
    remaining_quota = (
        pull.quota - get_logged_requests(_read_daily_log(warehouse, pull.day)).count()
    )
    pending = _get_pending_requests(warehouse, tickers, pull)
    unfetched = pending.join(
        read_stored_responses(warehouse, pull), REQUEST_KEY, "left_anti"
    )
    return apply_quota(
        unfetched,
        update_last_request_dates(warehouse),
        remaining_quota,
        pull.batch_size,
    )


def _send_and_flush(
    warehouse: Warehouse,
    table: Table,
    requests: DataFrame,
    transport: Transport,
    pull: Pull,
) -> int:
    """Send requests in chunks, flushing each before the next so an interruption loses at most one."""
    group_id = floor(col("batch_id") / pull.batches_per_save)
    grouped = materialize_to_scratch(requests.withColumn("group", group_id))
    max_id_expr = F.max(table.numbered_by or lit(None).cast("bigint"))
    group_stats = grouped.groupBy("group").agg(count("*"), max_id_expr).collect()
    last_id = max(
        (max_id for _, _, max_id in group_stats if max_id is not None), default=None
    )
    group_sizes = {group: size for group, size, _ in group_stats}
    pending = (
        materialize_to_scratch(_sort_by_group(transport.prepare(grouped), group_sizes))
        if group_sizes
        else grouped
    )

    pull_metadata = {"run_id": lit(pull.run_id), "fetch_date": lit(pull.day)}
    sent_count = 0
    with warehouse.load_in_parts(table, pull.day, last_id, pull.run_id) as flush:
        for group_range in _iter_flush_ranges(group_sizes, pull.seconds_per_save):
            chunk = pending.filter(col("group").between(*group_range))
            responses = send_requests(chunk, transport, pull.pacing)
            sent_count += flush(mask_api_keys(responses).withColumns(pull_metadata))
    return sent_count


def _sort_by_group(requests: DataFrame, group_sizes: Mapping[int, int]) -> DataFrame:
    """Range-partition and sort by group so each flush can skip other groups using Parquet statistics.

    The groups are already known; ``sort`` would prepare all requests again just to sample them.
    """
    parallelism = requests.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        len(group_sizes),
        max(parallelism, sum(group_sizes.values()) // REQUESTS_PER_FILE),
    )
    first_group = min(group_sizes)
    last_group = max(group_sizes)
    partition_id = floor(
        (col("group") - first_group) * num_partitions / (last_group + 1 - first_group)
    ).cast("int")
    return requests.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "group"
    )


def _iter_flush_ranges(
    group_sizes: Mapping[int, int], seconds: float
) -> Iterator[tuple[int, int]]:
    """Yield the first and last group of each flush, given the request count per group.

    Every flush has a fixed overhead of several Spark jobs, which dominates when responses are
    fast. Each flush is therefore sized from the time the caller spent on the previous one.
    """
    pending_groups = deque(sorted(group_sizes))
    capacity = 0.0
    while pending_groups:
        first_group = last_group = pending_groups.popleft()
        flush_size = group_sizes[first_group]
        while (
            pending_groups and flush_size + group_sizes[pending_groups[0]] <= capacity
        ):
            last_group = pending_groups.popleft()
            flush_size += group_sizes[last_group]
        start_time = monotonic()
        yield first_group, last_group
        elapsed = monotonic() - start_time
        capacity = (
            flush_size * min(FLUSH_GROWTH_FACTOR, seconds / elapsed) if elapsed else 0.0
        )


def _read_page_responses(warehouse: Warehouse, pull: Pull) -> DataFrame:
    request_columns = {
        "ticker": lit(None).cast("string"),
        "endpoint": lit(PAGE_ENDPOINT),
    }
    responses = read_stored_responses(warehouse, pull, PAGE_RESPONSES)
    return responses.withColumns({**request_columns, "outcome": response_outcome()})


def _responses_to_pages(responses: DataFrame) -> DataFrame:
    return responses.withColumnsRenamed({"body": "html", "run_ts": "fetched_at"})


def _read_listed_tickers(warehouse: Warehouse, pull: Pull) -> DataFrame:
    null_ids = dict.fromkeys(["page_id", "list_id"], lit(None))
    pages = _responses_to_pages(
        read_stored_responses(warehouse, pull, PAGE_RESPONSES)
    ).withColumns(null_ids)
    return filter_valid_lists(member_lists(pages)).select(explode("members.ticker"))


def _read_daily_log(warehouse: Warehouse, day: date) -> DataFrame:
    """Read a day's log entries from its daily partition and the monthly one holding imported history."""
    log = warehouse.read(API_RUN_LOG, [day.replace(day=1), day], lineage=True)
    return log.filter(coalesce("pull_date", to_date("run_ts")) == day)
