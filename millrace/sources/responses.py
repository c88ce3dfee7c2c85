"""Parse a log of HTTP responses into records.

The log has one row per attempt: ``payload_id`` (arrival order), ``pull_id`` (one paginated
extract), ``request_id``, ``attempt``, the ``request`` that was sent, ``http_status`` and ``body``.
:mod:`millrace.sources.rest` populates the log from a live service. This module reads only the
log, so it can be rerun without sending any requests.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    element_at,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    try_mod,
    when,
)

from millrace.functions.columns import Names, holds
from millrace.functions.json_values import (
    as_records,
    get_array_elements,
    is_object,
    json_text,
    unwrap_envelope,
)
from millrace.functions.text import null_if_in
from millrace.operators.chains import traverse_chains
from millrace.operators.duplicates import deduplicate
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import top_rows
from millrace.sources.documents import with_document
from millrace.storage import checkpoint

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429
# Response fields that may hold the next page's cursor, in order of precedence.
CURSOR_FIELDS = ("next_cursor", "next")


@dataclass(frozen=True)
class RetryPolicy:
    """Retry and backoff rules for HTTP requests.

    A 2xx status succeeds and any 4xx except 429 fails immediately. A 429 is retried after
    ``2 * delay_seconds`` times the attempt number. Everything else, including network errors, is
    retried after ``delay_seconds``.
    """

    max_tries: int = 3
    delay_seconds: int = 5

    def settles(self, status: int | Column) -> bool | Column:
        """Return whether a status, given as an int or a Column, is terminal (not retryable)."""
        succeeded = (status >= 200) & (status <= 299)
        return succeeded | (
            (status >= 400) & (status <= 499) & (status != HTTP_TOO_MANY_REQUESTS)
        )

    def wait_after(
        self, attempt: int | Column, status: int | Column | None
    ) -> int | Column:
        """Return the backoff in seconds between the given attempt and the next one."""
        rate_limit_delay = attempt * 2 * self.delay_seconds
        if isinstance(status, Column):
            return when(status == HTTP_TOO_MANY_REQUESTS, rate_limit_delay).otherwise(
                self.delay_seconds
            )
        return (
            rate_limit_delay if status == HTTP_TOO_MANY_REQUESTS else self.delay_seconds
        )


DEFAULT_RETRY_POLICY = RetryPolicy()


def get_first_ok_responses(
    responses: DataFrame, keys: Names = "request_id"
) -> DataFrame:
    """Return the earliest HTTP 200 response for each key (by default, each request)."""
    return deduplicate(
        responses.filter(col("http_status") == HTTP_OK), keys, "payload_id"
    )


def explode_response_records(
    responses: DataFrame, envelope: str | None = "data", scalar_field: str | None = None
) -> DataFrame:
    """Explode responses into one row per variant ``record``, with a 1-based ``record_no``."""
    records = as_records(unwrap_envelope("document", envelope), scalar_field)
    return _explode_page_records(
        with_document(responses).withColumn("records", records).drop("document", "body")
    )


def build_landing_rows(responses: DataFrame, envelope: str = "data") -> DataFrame:
    """Normalize each ``body`` to valid JSON and count its ``records``.

    An invalid body is wrapped as ``{"raw_text": ...}`` and flagged with ``is_raw_text``. The count
    is the length of a top-level or enveloped array, 1 for any other object and 0 for a scalar.
    """
    document = col("document")
    wrapped_body = to_json(
        struct(col("body").alias("raw_text")), {"ignoreNullFields": "false"}
    )
    fallback_count = (document.isNull() | is_object(document)).cast("int")
    columns = {
        "is_raw_text": document.isNull(),
        "records": coalesce(
            array_size(get_array_elements(unwrap_envelope(document, envelope))),
            fallback_count,
        ),
        "body": when(document.isNull(), wrapped_body).otherwise(col("body")),
    }
    return with_document(responses).withColumns(columns).drop("document")


@dataclass(frozen=True)
class PagedListings:
    """Paginated ``records``, plus a ``pulls`` summary with ``pages`` and ``is_complete``."""

    records: DataFrame
    pulls: DataFrame


def page_number() -> Column:
    """Return the requested page number, explicit or derived from a page-aligned offset, or null."""
    limit = col("request.page_limit")
    offset = col("request.page_offset")
    page_from_offset = when(try_mod(offset, limit) == 0, try_divide(offset, limit) + 1)
    return when(
        limit > 0, coalesce("request.page_no", page_from_offset.try_cast("int"))
    )


def read_numbered_pages(
    responses: DataFrame, max_pages: int | None = None, envelope: str | None = "data"
) -> PagedListings:
    """Read each pull's consecutive pages from page 1, for page-number or offset pagination.

    A pull is complete at its first page with fewer records than the limit. It is incomplete if it
    first hits ``max_pages`` or a page with no successful response. Later pages are ignored.
    """
    page_no = col("page_no")
    attempts = responses.select(
        "pull_id",
        page_number().alias("page_no"),
        *["payload_id", "http_status", "body", "request.page_limit"],
    )
    attempts = attempts.filter(
        page_no.between(1, max_pages) if max_pages else page_no >= 1
    )
    ok_responses = with_document(
        get_first_ok_responses(attempts, ["pull_id", "page_no"])
    )
    records = coalesce(
        get_array_elements(unwrap_envelope("document", envelope)), array()
    )
    is_partial = (size("records") < col("page_limit")).alias("short")
    parsed_pages = ok_responses.withColumn("records", records).select(
        "pull_id", "page_no", "records", is_partial
    )
    pages = checkpoint(parsed_pages)
    pulls = checkpoint(_find_last_pages(pages, attempts.select("pull_id").distinct()))
    is_in_range = page_no <= col("pages")
    valid_pages = lookup_join(
        pages, pulls, "pull_id", "inner", where=is_in_range, hot_in=attempts
    )
    return PagedListings(
        _explode_page_records(valid_pages.drop("short", "pages")), pulls
    )


def read_cursor_pages(
    responses: DataFrame, max_pages: int | None = None, envelope: str = "data"
) -> DataFrame:
    """Return each pull's records by following cursors from its initial, cursorless request.

    A pull ends at an empty page, or when the next cursor is missing, has no successful response
    or was already visited.
    """
    cursor = col("request.page_cursor")
    # A next cursor is never empty, so the empty string is a safe sentinel for the first page.
    attempts = responses.filter(~cursor.eqNullSafe("")).select(
        col("pull_id").alias("chain"),
        coalesce(cursor, lit("")).alias("node"),
        *["payload_id", "http_status", "body"],
    )
    next_cursor = coalesce(
        *[null_if_in(json_text("document", f"$.{f}")) for f in CURSOR_FIELDS]
    )
    pages = checkpoint(
        with_document(get_first_ok_responses(attempts, ["chain", "node"]))
        .withColumn("records", get_array_elements("document", f"$['{envelope}']"))
        .filter(array_size("records") > 0)
        .select("chain", "node", next_cursor.alias("next"), "records")
    )
    steps = traverse_chains(pages.drop("records"), start="", limit=max_pages)
    reachable_pages = pages.join(steps, ["chain", "node"])
    return _explode_page_records(
        reachable_pages.select(
            col("chain").alias("pull_id"), col("step").alias("page_no"), "records"
        )
    )


def simulate_retries(
    responses: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Replay each request's logged attempts under a retry policy and return the outcome.

    The result has ``attempts``, ``succeeded``, the last attempt's ``final_status`` and
    ``payload_id``, and the total backoff between attempts as ``wait_seconds``.
    """
    logged_attempts = responses.select(
        "request_id", "attempt", "payload_id", "http_status"
    )
    allowed_attempts = top_rows(
        logged_attempts,
        ["attempt", "payload_id"],
        policy.max_tries,
        "request_id",
        "try_no",
    )
    terminal_attempt_no = when(policy.settles(col("http_status")), col("try_no"))
    sorted_attempts = sort_array(
        collect_list(struct("try_no", "http_status", "payload_id"))
    )
    requests = allowed_attempts.groupBy("request_id").agg(
        coalesce(F.min(terminal_attempt_no), F.max("try_no")).alias("attempts"),
        sorted_attempts.alias("tries"),
    )

    def add_backoff(acc: Column, attempt: Column) -> Column:
        return acc + policy.wait_after(attempt["try_no"], attempt["http_status"])

    last_attempt = element_at("tries", col("attempts"))
    retried_attempts = F.slice("tries", 1, col("attempts") - 1)
    return requests.select(
        "request_id",
        "attempts",
        holds(last_attempt["http_status"].between(200, 299)).alias("succeeded"),
        last_attempt["http_status"].alias("final_status"),
        last_attempt["payload_id"].alias("payload_id"),
        aggregate(retried_attempts, lit(0), add_backoff).alias("wait_seconds"),
    )


def _find_last_pages(pages: DataFrame, pulls: DataFrame) -> DataFrame:
    """Find where each pull ends: at its first partial page, or before its first missing page."""
    page_no = col("page_no").cast("bigint")
    missing_marker = lit(None).cast("boolean")
    candidates = (
        pages.select("pull_id", page_no, "short")
        .union(pages.select("pull_id", page_no + 1, missing_marker))
        .union(pulls.select("pull_id", lit(1), missing_marker))
        .groupBy("pull_id", "page_no")
        .agg(F.max("short").alias("short"))
    )
    terminal_pages = candidates.filter(col("short").isNull() | col("short"))
    is_complete = min_by(holds(col("short")), "page_no")
    return terminal_pages.groupBy("pull_id").agg(
        (F.min("page_no") - (~is_complete).cast("int")).alias("pages"),
        is_complete.alias("is_complete"),
    )


def _explode_page_records(pages: DataFrame) -> DataFrame:
    exploded = pages.select("*", posexplode("records").alias("record_no", "record"))
    return exploded.withColumn("record_no", col("record_no") + 1).drop("records")
