"""A Spark data source that pulls a paged listings API from the executors.

Each saved search is paged with ``from``/``size`` parameters.  The offset
space of every (search, run date) is cut into fixed ranges, one input
partition each, so ranges are fetched in parallel and the partition count
bounds the request rate.  Inside a range the reader requests a page,
advances by the number of listings received and stops at the end of the
range or at the first empty page.  Transient failures (HTTP 429, 5xx,
network errors) are retried with exponential backoff up to ``max_tries``;
after that the task fails, so Spark reruns the range or stops the job.

Every request is returned as a row, failed tries included, with the same
columns as the stored page log, so accepted replies are chosen by
:func:`praia.sources.feed.accepted_replies` exactly as for stored pages.

The HTTP call is a picklable ``fetch(search_id, run_date, offset, size) ->
(status_code, body)``; :class:`HttpFetch` is one for plain GET requests.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_LOG_SCHEMA = (
    "page_id bigint, search_id string, run_date date, fetched_at timestamp_ntz, request_offset bigint, "
    "page_size int, attempt int, status_code int, body string"
)

Fetch = Callable[[str, dt.date, int, int], tuple[int, "str | None"]]


@dataclass(frozen=True)
class HttpFetch:
    """GET requests to ``url``.

    Every request sends the search's scope (its parameters in ``searches``),
    the field mask as ``includeFields`` if there is one, and ``from`` and ``size``.
    """

    url: str
    searches: dict[str, dict[str, str]]
    field_mask: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    timeout_s: float = 30.0

    def __call__(self, search_id: str, run_date: dt.date, offset: int, size: int) -> tuple[int, str | None]:
        mask = {"includeFields": self.field_mask} if self.field_mask else {}
        query = urlencode({**self.searches[search_id], **mask, "from": offset, "size": size}, doseq=True)
        try:
            with urlopen(Request(f"{self.url}?{query}", headers=self.headers), timeout=self.timeout_s) as reply:
                return reply.status, reply.read().decode("utf-8")
        except HTTPError as e:
            return e.code, None
        except (HTTPException, UnicodeDecodeError):  # a reply cut short: worth another try
            return 599, None


class OffsetRange(InputPartition):
    """Offsets from ``start`` to before ``end``; pages are cut at ``bound``, where the next range begins."""

    def __init__(self, index: int, search_id: str, run_date: str, start: int, end: int | None, bound: int | None):
        super().__init__(index)
        self.idx = index
        self.search_id, self.run_date, self.start, self.end, self.bound = search_id, run_date, start, end, bound


def listings_in(body: str | None) -> int | None:
    """Number of listings in a reply body, or None when it is not a valid envelope."""
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    found = doc.get("search", {}).get("result", {}).get("listings") if isinstance(doc, dict) else None
    return len(found) if isinstance(found, list) else None


def transient(status: int) -> bool:
    return status == 429 or status >= 500


class PagedReader(DataSourceReader):
    def __init__(self, options: dict, fetch: Fetch):
        self.fetch = fetch
        self.runs = json.loads(options["runs"])
        self.page_size = int(options.get("page_size", 20))
        self.range_size = int(options.get("range_size", 200))
        self.ranges = int(options.get("ranges", 1))
        cap = options.get("offset_cap")
        self.offset_cap = int(cap) if cap not in (None, "") else None
        self.max_tries = int(options.get("max_tries", 4))
        self.backoff_s = float(options.get("backoff_seconds", 1.0))
        self.pause_s = float(options.get("pause_seconds", 0.0))
        self.on_failure = options.get("on_failure", "raise")

    def partitions(self):
        parts = []
        for search_id, run_date, *span in self.runs:
            first = span[0] if span else 0
            stop = span[1] if len(span) > 1 else None
            starts = [first] if stop is not None else [first + k * self.range_size for k in range(self.ranges)]
            for start, bound in zip(starts, [*starts[1:], stop]):
                end = bound
                if self.offset_cap is not None:
                    if start > self.offset_cap:
                        break
                    end = self.offset_cap + 1 if bound is None else min(bound, self.offset_cap + 1)
                parts.append(OffsetRange(len(parts), search_id, run_date, start, end, bound))
        return parts

    def read(self, partition: OffsetRange) -> Iterator[tuple]:
        run_date = dt.date.fromisoformat(partition.run_date)
        offset = partition.start
        seq = 0
        skipped = False
        while partition.end is None or offset < partition.end:
            # A page never reaches into the next range, whatever came before it.
            size = self.page_size if partition.bound is None else min(self.page_size, partition.bound - offset)
            for attempt in range(1, self.max_tries + 1):
                try:
                    status, body = self.fetch(partition.search_id, run_date, offset, size)
                except OSError:
                    status, body = 599, None
                seq += 1
                page_id = (partition.idx << 32) | seq
                yield (page_id, partition.search_id, run_date, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                       offset, size, attempt, status, body)
                n = listings_in(body) if status == 200 else None
                if n is not None:
                    break
                refused = status != 200 and not transient(status)
                if self.on_failure != "raise" and (refused or attempt == self.max_tries):
                    break  # its failed tries are in the log; other ranges and runs go on
                if refused:
                    raise RuntimeError(f"{partition.search_id} offset {offset}: HTTP {status}")
                if attempt == self.max_tries:
                    raise RuntimeError(f"{partition.search_id} offset {offset}: failed {self.max_tries} tries")
                time.sleep(self.backoff_s * 2 ** (attempt - 1))
            if n == 0 or (n is None and (skipped or self.on_failure == "record")):
                return
            skipped = n is None
            offset += size if skipped else n
            time.sleep(self.pause_s)


class PagedListingSource(DataSource):
    """``spark.read.format("paged_listings")`` once registered with a fetch function.

    Options: ``runs`` (JSON list of ``[search_id, run_date]``,
    with a first offset as third entry to resume at, and the offset to stop
    before as fourth for a single range), ``page_size``
    (20), ``range_size`` (offsets per partition, 200), ``ranges`` (ranges per
    run; the last one is open-ended), ``offset_cap`` (none), ``max_tries``
    (4), ``backoff_seconds`` (1.0, doubled on every retry), ``pause_seconds``
    between pages (0) and ``on_failure``: ``raise`` fails the job when an
    offset fails all its tries, ``record`` ends that range and keeps its log,
    ``skip`` goes on with the next page and ends the range at the second
    failed page in a row.
    """

    fetch: Fetch | None = None

    @classmethod
    def name(cls) -> str:
        return "paged_listings"

    def schema(self) -> str:
        return PAGE_LOG_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        if self.fetch is None:
            raise RuntimeError("register a subclass with a fetch function: paged_source_with(fetch)")
        return PagedReader(self.options, type(self).fetch)


def paged_source_with(fetch: Fetch) -> type[PagedListingSource]:
    """A data source class bound to ``fetch``, ready for ``spark.dataSource.register``."""
    return type("BoundPagedListingSource", (PagedListingSource,), {"fetch": staticmethod(fetch)})
