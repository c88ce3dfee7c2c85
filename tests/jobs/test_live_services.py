"""Tests for jobs that call a REST service, using a fake transport so no real requests are sent."""

import json
from urllib.parse import parse_qsl, urlsplit

import pytest

from millrace import plans
from millrace.plans.services.pulls import extract_pulls
from millrace.sources.rest import Service
from tests.support.tables import rows, table, values

MISSING_DATA_DIR = "no such folder"


@pytest.fixture
def service():
    def handle_request(request, timeout):
        url = urlsplit(request.full_url)
        params = dict(parse_qsl(url.query))
        offset = int(params.get("offset", 0))
        limit = int(params.get("limit", 5))
        posts = [{"id": n} for n in range(5)]
        user_id = int(params.get("cursor", 1))
        match url.path:
            case "/posts":
                return 200, json.dumps(posts[offset : offset + limit])
            case "/small_pages":
                return 206, json.dumps(posts[offset : offset + 2]), 2
            case "/throttled":
                return (429, "later") if offset else (200, json.dumps(posts[:limit]))
            case "/users":
                return 200, json.dumps(
                    {"data": [{"id": user_id}], "next": str(min(user_id + 1, 3))}
                )
            case "/weather":
                return 200, json.dumps({"main": {"temp": len(params["q"])}})
        raise LookupError("the line is dead")

    return Service(
        "https://shop.test",
        connections=2,
        transport=handle_request,
        pause=lambda seconds: None,
    )


def test_pulls_paginate_and_retry_based_on_responses(spark, service, tmp_path):
    pagination = dict.fromkeys(["posts", "small_pages", "throttled"], "offset")
    pagination |= {"users": "cursor", "dead": None}
    pulls_df = table(
        "pull_id int, endpoint string, paging string",
        *[(1, *p) for p in pagination.items()],
    )
    report_df = extract_pulls(pulls_df, service, page_limit=3, output_dir=str(tmp_path))
    assert rows(report_df.drop("pull_id")) == [
        ("dead", 3, 0, 0, 10, None, False),
        ("posts", 2, 2, 5, 0, 200, True),
        ("small_pages", 3, 3, 5, 0, 206, True),
        ("throttled", 4, 1, 3, 30, 429, False),
        ("users", 3, 3, 3, 0, 200, True),
    ]
    log_df = spark.read.parquet(f"{tmp_path}/request_log/pulls").filter(
        "endpoint = 'throttled'"
    )
    assert rows(log_df, "method", "parameters", "http_status")[:2] == [
        ("GET", "limit=3&offset=0", 200),
        ("GET", "limit=3&offset=3", 429),
    ]
    assert spark.read.parquet(f"{tmp_path}/pulled_answers").count() == 9


@pytest.mark.parametrize(
    ("job", "options", "column", "expected"),
    [
        (plans.api_posts_export, {}, "post_id", [0, 1, 2, 3, 4]),
        (plans.rest_paged_extract, {"page_limit": 2}, "page_no", [1, 1, 2, 2, 3]),
        (plans.rest_cursor_extract, {}, "user_id", [1, 2, 3]),
        (
            plans.weather_summary,
            {"cities": ["Ufa", "Орёл"]},
            "current_temperature",
            [3, 4],
        ),
        (
            plans.rest_retry_outcomes,
            {"endpoints": ["posts", "dead"]},
            "attempts",
            [1, 3],
        ),
        (plans.raw_response_landing, {"endpoints": ["posts", "dead"]}, "records", [5]),
    ],
)
def test_job_calls_service_and_writes_request_log(
    spark, service, tmp_path, job, options, column, expected
):
    result_df = job(
        spark, MISSING_DATA_DIR, service=service, output_dir=str(tmp_path), **options
    )
    assert values(result_df, column) == expected
    assert list(tmp_path.glob("request_log/*/*/*.parquet"))
