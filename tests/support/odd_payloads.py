"""Generate synthetic staged documents and API responses, many of them deliberately malformed."""

import datetime as dt
import itertools
import json
import random
from collections.abc import Iterator, Sequence
from functools import partial

MIXED_TYPE_VALUES = [
    None,
    True,
    7,
    -1,
    7.0,
    2**63,
    "7",
    "",
    'текст\n"\\',
    [],
    [1],
    {},
    {"$date": 5},
]
ISO_TIMES = [
    *["2024-12-30T10:00:00Z", "2025-03-30T02:30:00Z", "2025-03-30T02:30:00.120+03:00"],
    *[
        "2025-06-01T00:00:00.000Z",
        "2025-06-01T23:30:00-02:30",
        "2025-02-30T00:00:00Z",
        "never",
    ],
]
LOG_TIMES = ["2025-06-30 00:00:00", "2025-06-30 00:00:01"]
LOG_TIMES += ["2025-07-09 08:00:00", "2025-06-31 08:00:00"]


def generate_edge_case_payloads(
    rng: random.Random, timestamps: Sequence[dt.datetime], emails: Sequence[str]
) -> list[dict]:
    """Generate random rows for the ``raw_payloads`` staging table, without ``payload_id``."""
    request_ids = itertools.count()

    def fuzz_document(**fields) -> dict:
        """Build a document, occasionally omitting a field or substituting a value of any type."""
        included = {
            name: value for name, value in fields.items() if rng.random() < 0.93
        }
        return {
            name: rng.choice([value] * 80 + MIXED_TYPE_VALUES)
            for name, value in included.items()
        }

    def build_payload_row(source: str, body, pull_id: int = 0, **overrides) -> dict:
        text = json.dumps(body, ensure_ascii=rng.random() < 0.5)
        invalid_bodies = [
            text[:-1],
            f"{text} x",
            None,
            "",
            "<html>",
            "404 Not Found",
            "null",
            "[1]",
        ]
        return {
            "source_name": source,
            "pull_id": pull_id,
            "request_id": next(request_ids),
            "attempt": 1,
            "received_at": rng.choice(timestamps),
            "body": rng.choice([text, f" {text}\n"] * 45 + invalid_bodies),
            **overrides,
        }

    def generate_attempts(
        source: str, body_factory, pull_id: int = 0, **request
    ) -> Iterator[dict]:
        request_id = next(request_ids)
        statuses = rng.choices(
            [200, 204, 302, 404, 429, 429, 503, None], k=rng.randrange(4)
        )
        for attempt, status in enumerate(
            statuses + [200] * (rng.random() < 0.9), start=1
        ):
            metadata = {
                "request_id": request_id,
                "request": request,
                "http_status": status,
            }
            yield build_payload_row(
                source, body_factory(), pull_id, attempt=min(attempt, 3), **metadata
            )

    def generate_payment(received_at: dt.datetime) -> dict:
        amount = {
            "$numberDecimal": rng.choice(
                ["10.5", "-2.675", "1E+3", "1" * 11, "NaN", "ten"]
            )
        }
        update_times = [
            text for text in ISO_TIMES if not received_at.isoformat() < text < "3"
        ]
        return fuzz_document(
            _id={"$oid": f"{rng.randrange(40):024x}"},
            payment_id=f"p{rng.randrange(9)}",
            order_id=rng.choice([1, 2**63 - 1]),
            amount=amount,
            payment_date={"$date": rng.choice(ISO_TIMES)},
            status="paid",
            created_at={
                "$date": rng.choice(ISO_TIMES),
                **rng.choice([{}, {}, {"zone": "UTC"}]),
            },
            updated_at={"$date": rng.choice(update_times)},
            refunds=[1.5, {"amount": amount}, [[{"$oid": "deep"}]]],
            receipt={
                "$binary": rng.choice([{"base64": "AAEC", "subType": "00"}, "AAEC"])
            },
        )

    def generate_posts_page(count: int) -> dict | list:
        text_fields = {"title": "Тема", "body": "a\tb"}
        records = [
            fuzz_document(userId=n, id=rng.randrange(9), **text_fields)
            for n in range(count)
        ]
        records = [rng.choice([post] * 12 + [None, 3]) for post in records]
        malformed_pages = [{"data": None}, {"data": {"id": 1}}, {}]
        return rng.choice([records, {"data": records}] * 14 + malformed_pages)

    def generate_users_page(next_cursor: str | None) -> dict:
        user = fuzz_document(id=rng.randrange(5), email=rng.choice(emails), name="Ли")
        records = [user, rng.choice(MIXED_TYPE_VALUES)]
        pagination_variants = [
            {"next_cursor": next_cursor, "next": next_cursor and "c1"},
            {"next_cursor": "", "next": next_cursor},
        ]
        return {
            "data": rng.choice([records] * 20 + [[], {"id": 1}]),
            **rng.choice(pagination_variants),
        }

    def generate_weather() -> dict:
        temperature_fields = "temp", "temp_min", "temp_max"
        readings = {
            name: rng.choice([-0.5, 0, 80, 81.5]) for name in temperature_fields
        }
        main = fuzz_document(humidity=rng.choice([80, 81]), **readings)
        wind = fuzz_document(speed=rng.choice([10, 10.1]))
        return fuzz_document(
            main=main, wind=wind, weather=[fuzz_document(description="снег"), {}]
        )

    rows = []
    for timestamp in rng.choices(timestamps, k=90):
        logged_at = rng.choice(LOG_TIMES)
        status = rng.choice(["success", "failed", "Failed"])
        run_log = {"dag_id": "shop", "task_id": "load", "status": status}
        run_log |= {
            "execution_date": logged_at,
            "duration_seconds": 1.5,
            "records_processed": 2**40,
        }
        load_log = fuzz_document(
            table_name="facts",
            records_per_second=rng.random(),
            load_timestamp=logged_at,
        )
        rows += [
            build_payload_row("run_log", fuzz_document(**run_log)),
            build_payload_row("load_log", load_log),
        ]
        rows.append(
            build_payload_row(
                "payments", generate_payment(timestamp), received_at=timestamp
            )
        )
    for pull_id in range(1, 16):
        page_count = rng.randrange(1, 7)
        city = rng.choice(["Орёл", "Kazan", "kazan", "Omsk", "Tver", "", None])
        for page in range(page_count + 1):
            page_params = (
                {"page_no": page + 1}
                if pull_id % 2
                else {"page_offset": page * 2 + (page == 4)}
            )
            page_size = 2 if page != page_count - 1 else rng.randrange(3)
            rows += generate_attempts(
                "posts",
                partial(generate_posts_page, page_size),
                pull_id,
                page_limit=2 * (pull_id != 7),
                **page_params,
            )
            next_cursor = (
                f"c{page + 1}"
                if page < page_count - 1
                else rng.choice([None, "c1", "gone"])
            )
            cursor = f"c{page}" if page else None
            rows += generate_attempts(
                "users",
                partial(generate_users_page, next_cursor),
                pull_id,
                page_cursor=cursor,
            )
        rows += generate_attempts("weather", generate_weather, city=city)
        rows += generate_attempts(
            "forecast",
            lambda: fuzz_document(list=[generate_weather(), generate_weather(), None]),
            city=city,
        )
        rows += generate_attempts(
            "daily_stats",
            lambda: rng.choice([*MIXED_TYPE_VALUES, {"data": [1, 2]}, {"data": 1}]),
        )
    return rows
