"""Send a DataFrame of HTTP requests from the executors and log every attempt.

:mod:`millrace.sources.responses` parses the resulting log into records. The log is checkpointed,
so reading it never resends a request; only a task retried after a failure does.

Each input row must have an ``endpoint``. It may also have a ``method``, a map of query ``params``
and a JSON body in ``data``. All input columns are passed through to the log.
"""

import datetime as dt
import itertools
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    bool_and,
    col,
    element_at,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.columns import Names, as_list, holds
from millrace.functions.json_values import (
    get_array_elements,
    parse_json,
    unwrap_envelope,
)
from millrace.operators.frames import as_schema, require_columns
from millrace.sources.responses import CURSOR_FIELDS, HTTP_OK, RetryPolicy
from millrace.storage import checkpoint

# Initial and maximum number of pages fetched per batch. The size doubles after each batch.
FIRST_WAVE, LONGEST_WAVE = 4, 1024

_ROWS_PER_BATCH = 64
_ATTEMPTS_SCHEMA = """tries array<struct<attempt:int, received_at:timestamp_ntz, parameters:string,
    http_status:int, body:string, page_size:int, error:string, wait_seconds:double>>"""
_NOT_JSON = object()


class Response(NamedTuple):
    """An HTTP status and body, plus the page size if the server sets its own."""

    status: int | None
    body: str | None
    page_size: int | None = None


# Takes a request and a timeout, and returns a Response or a (status, body) tuple.
Transport = Callable[[urllib.request.Request, float], tuple]


def over_http(request: urllib.request.Request, timeout: float) -> Response:
    """Send one request and return the response, without raising on HTTP error statuses."""
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        body = response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )
        page_size = response.headers.get("X-Per-Page", "")
        return Response(
            response.status, body, int(page_size) if page_size.isdecimal() else None
        )


@dataclass(frozen=True)
class Service:
    """A REST service client, limited to ``connections`` concurrent requests."""

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    timeout_seconds: float = 30
    policy: RetryPolicy = field(default_factory=RetryPolicy)
    transport: Transport = over_http
    pause: Callable[[float], object] = time.sleep

    def __post_init__(self) -> None:
        if urllib.parse.urlsplit(self.base_url).scheme not in ("http", "https"):
            raise ValueError("a service's address starts with http:// or https://")

    def for_pull(self, pull: dict) -> "Service":
        """Return the service to use for a pull. Override to supply per-pull credentials."""
        return self

    def ask(self, row: dict) -> dict:
        """Send a row's request with retries and return the row with its attempts in ``tries``.

        Transport exceptions are logged as the attempt's ``error`` and do not fail other requests.
        """
        params = dict(row.get("params") or ()) | _paging_params(
            row.get("request") or {}
        )
        query_string = urllib.parse.urlencode(params)
        attempts = []
        for attempt in itertools.count(1):
            response, error = Response(None, None), None
            try:
                request = self._request(row, query_string)
                response = Response(*self.transport(request, self.timeout_seconds))
            except Exception as exc:
                error = repr(exc)
            is_last = attempt >= self.policy.max_tries or self.policy.settles(
                response.status or 0
            )
            wait_seconds = (
                0 if is_last else self.policy.wait_after(attempt, response.status)
            )
            attempts.append(
                {
                    "attempt": attempt,
                    "received_at": dt.datetime.now(dt.UTC).replace(tzinfo=None),
                    "parameters": query_string,
                    "http_status": response.status,
                    "body": response.body,
                    "page_size": response.page_size,
                    "error": error,
                    "wait_seconds": wait_seconds,
                }
            )
            if is_last:
                return {**row, "tries": attempts}
            self.pause(wait_seconds)

    def _request(self, row: dict, query_string: str) -> urllib.request.Request:
        url = f"{self.base_url.rstrip('/')}/{urllib.parse.quote(row['endpoint'].lstrip('/'))}"
        if query_string:
            url += f"?{query_string}"
        data = row["data"].encode() if row.get("data") else None
        request = urllib.request.Request(url, data, method=row.get("method"))
        content_headers = {"Content-Type": "application/json"} if data else {}
        # Headers often hold credentials, so they must not follow a redirect to another host.
        for name, value in {**content_headers, **self.headers}.items():
            request.add_unredirected_header(name, value)
        return request


def fetch(requests: DataFrame, service: Service) -> DataFrame:
    """Send one request per row and return the response log."""
    return _to_response_log(
        _send_requests(requests, service, lambda row: [service.ask(row)])
    )


def fetch_numbered_pages(
    pulls: DataFrame,
    service: Service,
    page_limit: int = 100,
    *,
    by: str = "offset",
    max_pages: int | None = None,
    envelope: str | None = "data",
) -> DataFrame:
    """Paginate each ``pull_id`` by ``offset`` or by ``page`` until a page is not full.

    Each batch of pages is distributed over all connections, so even a single pull is fetched in
    parallel. Some pages past the end may be requested; they are ignored when the log is read.
    """
    if by not in ("offset", "page"):
        raise ValueError(f"pages are asked for by 'offset' or 'page', not {by!r}")
    require_columns(pulls, "pull_id")
    page_no = col("_page")
    last_attempt = element_at("tries", -1)
    paging_fields = (
        {"page_no": page_no}
        if by == "page"
        else {"page_offset": (page_no - 1) * page_limit}
    )
    record_count = array_size(
        get_array_elements(unwrap_envelope(parse_json(last_attempt["body"]), envelope))
    )
    is_full = holds(
        (last_attempt["http_status"] == HTTP_OK) & (record_count >= page_limit)
    )
    batches, active_pulls = [], pulls
    for first_page, last_page in _iter_page_ranges(max_pages):
        pages = active_pulls.withColumn(
            "_page", explode(sequence(lit(first_page), lit(last_page)))
        )
        requests = pages.withColumn(
            "request", _paging_struct(page_limit, **paging_fields)
        ).drop("_page")
        batches.append(
            _send_requests(requests, service, lambda row: [service.ask(row)])
        )
        continuing_pulls = (
            batches[-1]
            .groupBy("pull_id")
            .agg(bool_and(is_full).alias("full"))
            .where("full")
        )
        active_pulls = checkpoint(
            active_pulls.join(continuing_pulls, "pull_id", "left_semi")
        )
        if active_pulls.isEmpty():
            break
    return _to_response_log(reduce(DataFrame.unionByName, batches))


def fetch_cursor_pages(
    pulls: DataFrame,
    service: Service,
    page_limit: int = 100,
    *,
    max_pages: int | None = None,
    envelope: str = "data",
) -> DataFrame:
    """Fetch each ``pull_id`` using cursor pagination; see :func:`fetch_paginated`."""
    cursor_pulls = pulls.withColumn("paging", lit("cursor"))
    return fetch_paginated(
        cursor_pulls, service, page_limit, max_pages=max_pages, envelope=envelope
    )


def fetch_paginated(
    pulls: DataFrame,
    service: Service,
    page_limit: int = 100,
    *,
    max_pages: int | None = None,
    envelope: str = "data",
    exclude_from_log: Names = (),
) -> DataFrame:
    """Fetch each ``pull_id`` page by page, continuing only while the response indicates more data.

    A pull's ``paging`` is ``offset``, ``page``, ``cursor``, or null for a single request.
    Pagination stops at a failed page, a partial numbered page, or a cursor page that is empty or
    has no new cursor. The log also has each request's ``page_no`` and, on success, its count of
    ``records``. ``exclude_from_log`` columns are passed to :meth:`Service.for_pull` but not logged.

    Each pull runs in a single task, which buffers a few pages at a time. To fetch a large extract
    in parallel, split it into several pulls (e.g. by day) or use :func:`fetch_numbered_pages`.
    """
    require_columns(pulls, ["pull_id", "paging"])
    null_int = lit(None).cast("int")
    paging_columns = {
        "request": _paging_struct(page_limit),
        "page_no": null_int,
        "records": null_int,
    }
    requests = pulls.withColumns(paging_columns)
    paginate = partial(
        _fetch_pages, service=service, max_pages=max_pages, envelope=envelope
    )
    return _to_response_log(
        _send_requests(requests, service, paginate, exclude_from_log)
    )


def _iter_page_ranges(max_pages: int | None) -> Iterator[tuple[int, int]]:
    last_page, batch_size = 0, FIRST_WAVE
    while not max_pages or last_page < max_pages:
        yield last_page + 1, min(
            last_page + batch_size, max_pages or last_page + batch_size
        )
        last_page = last_page + batch_size
        batch_size = min(2 * batch_size, LONGEST_WAVE)


def _paging_struct(page_limit: int, **paging_fields: Column) -> Column:
    types = {
        "page_limit": "int",
        "page_offset": "int",
        "page_no": "int",
        "page_cursor": "string",
    }
    values = {"page_limit": page_limit, **paging_fields}
    return struct(
        *[lit(values.get(name)).cast(types[name]).alias(name) for name in types]
    )


def _paging_params(request: dict) -> dict:
    size_param = "limit" if request.get("page_no") is None else "per_page"
    param_to_field = {
        size_param: "page_limit",
        "offset": "page_offset",
        "page": "page_no",
        "cursor": "page_cursor",
    }
    return {
        name: request[key]
        for name, key in param_to_field.items()
        if request.get(key) is not None
    }


def _fetch_pages(
    pull: dict, service: Service, max_pages: int | None, envelope: str
) -> Iterator[dict]:
    service = service.for_pull(pull)
    paging = pull["paging"]
    limit = pull["request"]["page_limit"]
    offset, cursor, seen_cursors = 0, None, set()
    for page_no in itertools.islice(itertools.count(1), max_pages or None):
        fields_by_mode = {
            "offset": {"page_offset": offset},
            "page": {"page_no": page_no},
            "cursor": {"page_cursor": cursor},
        }
        request = {"page_limit": limit, **fields_by_mode[paging]} if paging else {}
        page = service.ask({**pull, "request": request, "page_no": page_no})
        last_attempt = page["tries"][-1]
        if last_attempt["http_status"] not in range(200, 300):
            yield page
            return
        document = _parse_json(last_attempt["body"])
        record_count = _count_records(document, paging, envelope)
        yield {**page, "records": record_count}

        page_size = last_attempt["page_size"] or limit
        seen_cursors.add(cursor)
        offset = offset + page_size
        cursor = _next_cursor(document)
        has_more = (
            record_count and cursor not in seen_cursors
            if paging == "cursor"
            else record_count >= page_size
        )
        if not (paging and has_more):
            return


def _parse_json(body: str | None) -> Any:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        return json.loads(body or "", parse_int=float, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return _NOT_JSON


def _count_records(document: Any, paging: str | None, envelope: str) -> int:
    """Count a page's records. An unpaginated non-list response counts as 1, or 0 if a scalar."""
    if isinstance(document, dict) and isinstance(document.get(envelope), list):
        return len(document[envelope])
    if isinstance(document, list):
        return 0 if paging == "cursor" else len(document)
    return int(not paging and (isinstance(document, dict) or document is _NOT_JSON))


def _next_cursor(document: Any) -> str | None:
    candidates = map(document.get, CURSOR_FIELDS) if isinstance(document, dict) else ()
    cursor = next(
        (cursor for cursor in candidates if cursor and isinstance(cursor, str)), None
    )
    # JSON allows unpaired surrogates, which cannot be encoded in a URL or in the log.
    return cursor and cursor.encode(errors="replace").decode()


def _send_requests(
    requests: DataFrame,
    service: Service,
    fetch_fn: Callable[[dict], Iterable[dict]],
    exclude_from_log: Names = (),
) -> DataFrame:
    require_columns(requests, "endpoint")
    schema = StructType(
        [
            *requests.drop(*as_list(exclude_from_log)).schema.toNullable(),
            *as_schema(_ATTEMPTS_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def send_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = (
            response
            for batch in batches
            for row in batch.to_pylist()
            for response in fetch_fn(row)
        )
        while chunk := list(itertools.islice(responses, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return checkpoint(
        requests.repartition(service.connections).mapInArrow(send_batches, schema)
    )


def _to_response_log(responses: DataFrame) -> DataFrame:
    requests = responses.withColumn("request_id", monotonically_increasing_id())
    attempts = requests.select("*", inline("tries")).drop("tries")
    return checkpoint(attempts.withColumn("payload_id", monotonically_increasing_id()))
