"""Web requests are answered by made-up functions inside the tasks, so nothing is ever sent."""

import email
import io
import json
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.request import Request
from urllib.response import addinfourl

import pytest
from pyspark.sql.functions import col

from millrace.functions.json_values import json_integer
from millrace.sources import responses, rest
from tests.support.tables import rows, table, values


def make_service(transport, **options):
    policy = responses.RetryPolicy(delay_seconds=0)
    return rest.Service(
        "https://shop.test/v1/",
        connections=2,
        policy=policy,
        transport=transport,
        **options,
    )


def test_a_row_becomes_a_request():
    def echo(request, timeout):
        sent = [request.get_method(), request.full_url, (request.data or b"").decode()]
        return 200, json.dumps([*sent, request.unredirected_hdrs.get("Accept")])

    requests = table(
        "endpoint string, method string, params map<string,string>, data string",
        ("/a b", None, [("q", "x&y")], None),
        ("c", "PUT", None, "{}"),
    )
    log = rest.fetch(requests, make_service(echo, headers={"Accept": "text/json"}))
    assert list(map(json.loads, values(log, "body"))) == [
        ["GET", "https://shop.test/v1/a%20b?q=x%26y", "", "text/json"],
        ["PUT", "https://shop.test/v1/c", "{}", "text/json"],
    ]


def test_tries_follow_the_policy_and_are_logged():
    scripts = {"ok": [200], "gone": [404], "late": [429, 503, 200], "down": [None] * 5}

    def scripted(request, timeout):
        if (status := scripts[request.full_url.split("/")[-1]].pop(0)) is None:
            raise TimeoutError("no answer")
        return status, "{}"

    log = rest.fetch(table("endpoint string", *scripts), make_service(scripted))
    tries = log.drop("request_id", "wait_seconds")
    outcomes = responses.simulate_retries(log).join(tries, "payload_id")
    assert rows(
        outcomes, "endpoint", "attempts", "succeeded", "wait_seconds", "error"
    ) == [
        ("down", 3, False, 10, "TimeoutError('no answer')"),
        ("gone", 1, False, 0, None),
        ("late", 3, True, 15, None),
        ("ok", 1, True, 0, None),
    ]


def test_reading_the_log_sends_nothing_again(tmp_path):
    def counting(request, timeout):
        with (tmp_path / "calls").open("a") as calls:
            calls.write("x")
        return 200, "[1, 2]"

    log = rest.fetch(table("endpoint string", "a"), make_service(counting))
    assert (log.count(), responses.explode_response_records(log).count()) == (1, 2)
    assert (tmp_path / "calls").read_text() == "x"


@pytest.mark.parametrize(
    ("by", "max_pages"), [("offset", None), ("page", None), ("page", 5)]
)
def test_numbered_listings_are_read_to_their_end(by, max_pages):
    def listing(request, timeout):
        url = urlsplit(request.full_url)
        asked = {name: int(value) for name, value in parse_qsl(url.query)}
        size = asked["limit"] if by == "offset" else asked["per_page"]
        start = asked["offset"] if by == "offset" else (asked["page"] - 1) * size
        records = list(range(int(url.path.split("/")[-1])))
        return 200, json.dumps({"data": records[start : start + size]})

    pulls = table("pull_id int, endpoint string", *[(n, str(n)) for n in (0, 3, 8, 27)])
    log = rest.fetch_numbered_pages(
        pulls, make_service(listing), 2, by=by, max_pages=max_pages
    )
    read = responses.read_numbered_pages(log, max_pages)
    reach = 2 * max_pages if max_pages else 99
    assert rows(read.records, "pull_id", json_integer("record")) == [
        (pull, n) for pull in (3, 8, 27) for n in range(min(pull, reach))
    ]
    assert values(read.pulls.filter(~col("is_complete")), "pull_id") == [27] * bool(
        max_pages
    )


@pytest.mark.parametrize(("max_pages", "pages"), [(None, 3), (2, 2)])
def test_cursors_are_followed_until_they_end_or_loop(max_pages, pages):
    def listing(request, timeout):
        url = urlsplit(request.full_url)
        page = int(dict(parse_qsl(url.query)).get("cursor", 1))
        last = {"next_cursor": "2"} if url.path.endswith("loops") else {}
        return 200, json.dumps(
            {"data": [page], **({"next": str(page + 1)} if page < 3 else last)}
        )

    pulls = table("pull_id int, endpoint string", (1, "ends"), (2, "loops"))
    log = rest.fetch_cursor_pages(pulls, make_service(listing), max_pages=max_pages)
    found = rows(
        responses.read_cursor_pages(log), "pull_id", "page_no", json_integer("record")
    )
    assert found == [
        (pull, page, page) for pull in (1, 2) for page in range(1, pages + 1)
    ]
    assert log.count() == len(found)


def test_only_web_addresses_are_services():
    with pytest.raises(ValueError, match="http"):
        rest.Service("file:///data")


@pytest.mark.parametrize("status", [200, 503])
def test_an_answer_is_decoded_whatever_its_status(monkeypatch, status):
    headers = email.message_from_string(
        "Content-Type: text/plain; charset=windows-1251"
    )
    headers["X-Per-Page"] = "5"
    body = io.BytesIO("ответ".encode("cp1251"))
    url = "https://shop.test"

    def answer(request, timeout):
        if status != 200:
            raise HTTPError(url, status, "unavailable", headers, body)
        return addinfourl(body, headers, url, status)

    monkeypatch.setattr("urllib.request.urlopen", answer)
    assert rest.over_http(Request(url), 1) == (status, "ответ", 5)
