"""Python reference implementations of jobs not expressible in SQL. Each returns rows as tuples."""

import bz2
import csv
import datetime as dt
import gzip
import io
import json
import math
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

from millrace.plans.definitions import get_sql_with_dependencies
from tests.support.tables import run_in_duckdb, read_source_rows

PARSE_ERRORS = (
    ValueError,
    TypeError,
    AttributeError,
    LookupError,
    EOFError,
    OSError,
    zlib.error,
)
REQUIRED_COLUMNS = """delivery_id order_id courier_id pickup_time delivery_time status
    delivery_duration_minutes"""
SEPARATORS = {"comma": ",", "semicolon": ";", "tab": "\t", "pipe": "|"}


def files(data_dir: str, pattern: str) -> Iterator[tuple[str, bytes | None]]:
    for row in read_source_rows(data_dir, "landed_files"):
        if re.fullmatch(pattern, row["file_path"]):
            yield row["file_path"], row["file_bytes"]


def attempt(func, *args):
    try:
        return func(*args)
    except (*PARSE_ERRORS, zipfile.BadZipFile, ElementTree.ParseError):
        return None


def lines(
    content: bytes | None, delimiter: str = ",", encoding: str = "utf-8-sig"
) -> list[list]:
    text = attempt(bytes.decode, content, encoding) or ""
    return [
        line
        for line in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        if line
    ]


def rows_to_dicts(table: list[list], repeats: bool = False) -> list[dict]:
    if not table or (not repeats and len(set(table[0])) < len(table[0])):
        return []
    valid_rows = [row for row in table[1:] if len(row) <= len(table[0])]
    return [
        {name: text or None for name, text in list(zip(table[0], row))[::-1]}
        for row in valid_rows
    ]


def integer(text: str | None, bits: int = 64) -> int | None:
    limit = 2 ** (bits - 1)
    is_valid = re.fullmatch("[+-]?[0-9]+", text or "") and -limit <= int(text) < limit
    return int(text) if is_valid else None


def number(text) -> float | None:
    value = None if isinstance(text, bool) else attempt(float, text)
    return value if value is not None and math.isfinite(value) else None


def parse_timestamp(
    text: str | None, fmt: str = "%Y-%m-%d %H:%M:%S"
) -> dt.datetime | None:
    timestamp = attempt(dt.datetime.strptime, text, fmt)
    return timestamp if timestamp and timestamp.strftime(fmt) == text else None


def parse_filename_date(name: str, pattern: str) -> dt.date | None:
    timestamp = parse_timestamp(attempt(lambda: re.search(pattern, name)[1]), "%Y%m%d")
    return timestamp and timestamp.date()


def round_half_up(value: Decimal, places: int) -> Decimal:
    return value.quantize(Decimal(10) ** -places, ROUND_HALF_UP)


def typed_or_none(value, kind: type):
    if kind is float and type(value) is int:
        return float(value)
    return (
        value
        if type(value) is kind and (kind is not int or -(2**63) <= value < 2**63)
        else None
    )


def as_text(value) -> str | None:
    return (
        value or None if value is None or isinstance(value, str) else json.dumps(value)
    )


def sale(record: dict) -> tuple:
    text_values = record.get("transaction_id"), record.get("product_name")
    return *text_values, integer(record.get("quantity")), number(record.get("price"))


def zip_member(content: bytes) -> tuple[str, bytes]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    name = "sales.csv" if "sales.csv" in archive.namelist() else archive.namelist()[0]
    return name, archive.read(name)


def json_records(content: bytes) -> list[dict] | None:
    value = json.loads(content.decode("utf-8-sig"))
    if isinstance(value, list):
        return [item for item in value if isinstance(item, dict)]
    return [value] if isinstance(value, dict) else None


def sheet_records(content: bytes) -> dict[int, dict]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_part(name: str) -> ElementTree.Element:
        return ElementTree.fromstring(archive.read(f"xl/{name}"))

    rel_id = next(
        v
        for k, v in read_part("workbook.xml").find(".//{*}sheet").items()
        if k.endswith("}id")
    )
    sheet_path = (
        read_part("_rels/workbook.xml.rels").find(f"*[@Id='{rel_id}']").get("Target")
    )
    cells = defaultdict(dict)
    for cell in read_part(sheet_path).iterfind(".//{*}c"):
        column, row = re.fullmatch("([A-Z]+)([0-9]+)", cell.get("r")).groups()
        cell_type = cell.get("t", "n")
        text = "".join(cell.itertext())
        if cell_type == "s":
            text = "".join(read_part("sharedStrings.xml")[int(text)].itertext())
        cells[int(row)][column] = {"n": float, "b": lambda flag: flag == "1"}.get(
            cell_type, str
        )(text)
    header = cells.pop(min(cells)) if cells else {}
    return {
        row: {header.get(c): v for c, v in row_cells.items()}
        for row, row_cells in cells.items()
    }


def file_manifest(data_dir):
    for row in read_source_rows(data_dir, "landed_files"):
        path, modified_at, content = row.values()
        name = path.split("/")[-1]
        size = attempt(len, content)
        line_count = None
        if content is not None and name.endswith((".csv", ".tsv")):
            line_count = max(len(io.BytesIO(content).readlines()) - 1, 0)
        yield path, name, parse_filename_date(
            name, "([0-9]{8})"
        ), size, modified_at, line_count


def csv_header_audit(data_dir):
    for path, content in files(data_dir, r"deliveries/.*\.csv"):
        if not (table := lines(content)):
            yield path, False, None, None, None, False
            continue
        missing = sorted(set(REQUIRED_COLUMNS.split()) - set(table[0]))
        duplicates = sorted(
            name for name, count in Counter(table[0]).items() if count > 1
        )
        yield path, True, missing, duplicates, len(
            table
        ) == 1, not missing and not duplicates


def csv_bad_line_report(data_dir):
    for path, content in files(data_dir, r"(deliveries|sales)/.*\.csv"):
        if table := lines(content):
            expected, *field_counts = map(len, table)
            too_few = sum(n < expected for n in field_counts)
            too_many = sum(n > expected for n in field_counts)
            yield path, expected, field_counts.count(expected), too_few, too_many


def delivery_files_union(data_dir):
    for path, content in files(data_dir, r"deliveries/.*\.csv(\.gz|\.bz2)?"):
        decompress = {"gz": gzip.decompress, "bz2": bz2.decompress}.get(
            path.split(".")[-1], bytes
        )
        for record in rows_to_dicts(lines(attempt(decompress, content))):
            get_field = {
                k: v for k, v in record.items() if v not in ("NA", "N/A", "null")
            }.get
            yield (
                path,
                *[
                    integer(get_field(name))
                    for name in ("delivery_id", "order_id", "courier_id")
                ],
                *[
                    parse_timestamp(get_field(name))
                    for name in ("pickup_time", "delivery_time")
                ],
                *[
                    get_field("status"),
                    integer(get_field("delivery_duration_minutes"), 32),
                    get_field("note"),
                ],
            )


def delivery_totals(data_dir):
    groups = defaultdict(list)
    for path, *_, status, _, _ in delivery_files_union(data_dir):
        if path.endswith(".csv"):
            groups[parse_filename_date(path, r"([0-9]{8})\.csv$"), status].append(path)
    return [(*key, len(paths), len(set(paths))) for key, paths in groups.items()]


def daily_delivery_kpis(data_dir):
    deliveries_by_day = defaultdict(list)
    for _, start, end, status in {
        (row[1], *row[4:7]) for row in delivery_files_union(data_dir)
    }:
        if start:
            has_valid_end = end is not None and end >= start
            duration = (
                (end - start) // dt.timedelta(minutes=1) if has_valid_end else None
            )
            deliveries_by_day[start.date()].append((duration, status))
    for day, deliveries in deliveries_by_day.items():
        durations = [duration for duration, _ in deliveries if duration is not None]
        avg_minutes = int(
            round_half_up(Decimal(sum(durations)) / max(len(durations), 1), 0)
        )
        delivered_count = sum(status == "delivered" for _, status in deliveries)
        yield day, len(deliveries), avg_minutes, round_half_up(
            Decimal(delivered_count) / len(deliveries), 4
        )


def latest_files_scan(data_dir):
    files_by_depot = defaultdict(list)
    for row in sorted(
        read_source_rows(data_dir, "landed_files"), key=lambda row: row["file_path"]
    ):
        depot = re.fullmatch(r"deliveries/([^/]*)/[^/]*\.csv", row["file_path"])
        if depot and row["modified_at"] >= dt.datetime(2025, 6, 24):
            files_by_depot[depot[1]].append(row)
    for depot, depot_files in files_by_depot.items():
        latest_files = sorted(
            depot_files, key=lambda row: row["modified_at"], reverse=True
        )[:5]
        for rank, row in enumerate(latest_files, start=1):
            record_count = len(rows_to_dicts(lines(row["file_bytes"])))
            yield row["file_path"], depot, rank, row["modified_at"], record_count


def supplier_catalog_scan(data_dir):
    for path, content in files(data_dir, "suppliers/.*"):
        encoding = "windows-1251" if attempt(bytes.decode, content) is None else "utf-8"
        tables = {
            name: lines(content, delimiter, encoding.replace("utf-8", "utf-8-sig"))
            for name, delimiter in SEPARATORS.items()
        }
        field_counts = {
            name: set(map(len, table[:5])) for name, table in tables.items()
        }
        consistent_counts = {
            name: max(counts)
            for name, counts in field_counts.items()
            if len(counts) == 1
        }
        if max(consistent_counts.values(), default=0) > 1:
            name = max(consistent_counts, key=consistent_counts.get)
            for get_field in (
                record.get for record in rows_to_dicts(tables[name], repeats=True)
            ):
                in_stock = {"true": True, "false": False}.get(
                    str(get_field("in_stock")).lower()
                )
                product = (
                    integer(get_field("product_id")),
                    get_field("product_name"),
                    get_field("category"),
                )
                offer = number(get_field("price")), get_field("supplier"), in_stock
                yield path, encoding, name, *product, *offer


def json_files_scan(data_dir):
    schema = {
        "transaction_id": str,
        "product_name": str,
        "quantity": int,
        "price": float,
    }
    for path, content in files(data_dir, r"sales/.*\.json"):
        for record in attempt(json_records, content) or []:
            yield (
                path,
                *[
                    typed_or_none(record.get(name), dtype)
                    for name, dtype in schema.items()
                ],
                typed_or_none(record.get("sale_date"), str),
                typed_or_none(attempt(lambda: record["payment"]["method"]), str),
                typed_or_none(
                    attempt(lambda: record["payment"]["till"]["number"]), int
                ),
            )


def zip_archive_scan(data_dir):
    for path, content in files(data_dir, r"sales/.*\.zip"):
        member_name, member_bytes = attempt(zip_member, content) or (None, None)
        for record in rows_to_dicts(lines(member_bytes)):
            yield path, member_name, *sale(record), record.get("sale_date")


def workbook_scan(data_dir):
    for path, content in files(data_dir, r"sales/.*\.xlsx"):
        for row_no, record in (attempt(sheet_records, content) or {}).items():
            quantity, price = (
                typed_or_none(record.get(name), float) for name in ("quantity", "price")
            )
            is_integer = quantity is not None and quantity.is_integer()
            int_quantity = typed_or_none(int(quantity), int) if is_integer else None
            text_columns = "transaction_id", "product_name", "sale_date"
            text_values = [
                typed_or_none(record.get(name), str) for name in text_columns
            ]
            yield path, row_no, *text_values[:2], int_quantity, price, text_values[2]


def sales_readers() -> dict:
    def read_delimited(content, delimiter=","):
        table = lines(content, delimiter)
        return rows_to_dicts(table, repeats=True) if table else None

    return {
        "csv": read_delimited,
        "tsv": lambda content: read_delimited(content, "\t"),
        "zip": lambda content: read_delimited(zip_member(content)[1]),
        "json": json_records,
        "xlsx": lambda content: list(sheet_records(content).values()),
    }


def store_sales_summary(data_dir):
    sales_by_store_day = defaultdict(set)
    for path, content in files(data_dir, "sales/.*/.*"):
        for record in attempt(sales_readers().get(path.split(".")[-1]), content) or []:
            get_text = {name: as_text(value) for name, value in record.items()}.get
            sold_at = attempt(dt.datetime.fromisoformat, get_text("sale_date"))
            day = (
                sold_at.date()
                if sold_at
                else parse_filename_date(path.split("/")[-1], "([0-9]{8})")
            )
            quantity = integer(
                re.sub(r"\.0+$", "", (get_text("quantity") or "").strip())
            )
            key, product = (
                re.sub(r"^(-?[0-9]+)\.0+$", r"\1", get_text(name) or "")
                for name in ("transaction_id", "product_name")
            )
            sale_row = (key or object(), product), quantity, number(get_text("price"))
            sales_by_store_day[path.split("/")[1], day].add(sale_row)
    for key, sales in sales_by_store_day.items():
        amounts = [
            round_half_up(Decimal(str(price)), 2) * quantity
            for _, quantity, price in sales
            if None not in (quantity, price)
            and abs(quantity) < 2**31
            and abs(price) < 1e10
        ]
        yield *key, len(sales), len(sales) - len(amounts), sum(amounts, Decimal())


def mixed_format_ingest(data_dir):
    readers = sales_readers()
    for path, content in files(data_dir, "sales/.*"):
        file_format = path.split(".")[-1]
        records = attempt(readers.get(file_format), content)
        read_status = "unreadable" if records is None else "loaded"
        status = read_status if file_format in readers else "unsupported"
        prices = [number(record.get("price")) for record in records or []]
        rounded_prices = [
            round_half_up(Decimal(str(p)), 2)
            for p in prices
            if p is not None and abs(p) < 1e18
        ]
        yield path, file_format, status, len(prices), sum(rounded_prices, Decimal())


def file_watermark_filter(data_dir):
    for path, content in files(data_dir, r"sales/.*\.csv"):
        table = lines(content)
        candidate_cols = "sale_date", "timestamp", "date", "created_at", "updated_at"
        for record in rows_to_dicts(table):
            watermark_col = next(
                (name for name in candidate_cols if name in table[0]), None
            )
            timestamp = parse_timestamp(record.get(watermark_col)) or parse_timestamp(
                record.get(watermark_col), "%Y-%m-%d"
            )
            if watermark_col is None or (
                timestamp and timestamp > dt.datetime(2025, 6, 25, 12)
            ):
                yield path, watermark_col, timestamp, *sale(record)


def file_schema_check(data_dir):
    expected_types = dict.fromkeys(
        ["transaction_id", "product_name", "sale_date"], "text"
    )
    int_pattern = "[+-]?[0-9]+"
    type_patterns = {
        "empty": "",
        "integer": int_pattern,
        "float": rf"{int_pattern}(\.[0-9]+)?",
        "text": "(?s).*",
    }
    for path, content in files(data_dir, r"sales/.*\.csv"):
        table = lines(content)
        if table and len(set(table[0])) == len(table[0]):
            for name, expected_type in (
                expected_types | {"quantity": "integer", "price": "float"}
            ).items():
                values = [
                    record[name] for record in rows_to_dicts(table) if record.get(name)
                ]
                matching_types = (
                    t
                    for t in type_patterns
                    if all(re.fullmatch(type_patterns[t], v) for v in values)
                )
                inferred_type = next(matching_types) if name in table[0] else None
                yield path, name, expected_type, inferred_type, {
                    None: "error",
                    expected_type: "ok",
                }.get(inferred_type, "warning")


def documents(data_dir: str, source: str) -> Iterator[tuple[dict, dict]]:
    for row in read_source_rows(data_dir, "raw_payloads"):
        body = attempt(json.loads, row["body"])
        if row["source_name"] == source and isinstance(body, dict):
            yield row, body


def user_catalog_merge(data_dir):
    users = [
        (
            row["email"],
            row["customer_id"],
            f"{row['first_name']} {row['last_name']}",
            "postgres",
        )
        for row in run_in_duckdb(
            get_sql_with_dependencies("current_customers"), data_dir
        ).to_pylist()
    ]
    for row, body in documents(data_dir, "users"):
        for user in typed_or_none(body.get("data"), list) or []:
            if row["http_status"] == 200 and isinstance(user, dict):
                schema = {"email": str, "id": int, "name": str}
                users.append(
                    (
                        *[
                            typed_or_none(user.get(name), schema[name])
                            for name in schema
                        ],
                        "api",
                    )
                )
    for _, content in files(data_dir, r"users/[^/]*/[^/]*\.csv"):
        for get_field in (record.get for record in rows_to_dicts(lines(content))):
            users.append(
                (
                    get_field("email"),
                    integer(get_field("user_id")),
                    get_field("full_name"),
                    "csv",
                )
            )

    def sort_key(user: tuple) -> tuple:
        _, user_id, name, source = user
        priority = ["postgres", "api", "csv"].index(source)
        return priority, user_id is None, user_id, name is None, name

    return list(
        {user[0]: user for user in sorted(users, key=sort_key, reverse=True)}.values()
    )


def user_catalog_statistics(data_dir):
    catalog = user_catalog_merge(data_dir)
    domain_counts = Counter(
        email.split("@")[1] for email, *_ in catalog if "@" in (email or "")
    )
    yield "total", "all", len(catalog)
    yield from (
        ("source", *item) for item in Counter(user[3] for user in catalog).items()
    )
    for domain in sorted(
        domain_counts, key=lambda domain: (-domain_counts[domain], domain)
    )[:5]:
        yield "domain", domain, domain_counts[domain]


def multi_source_extract(data_dir):
    def count_records(pattern: str) -> int:
        return sum(
            len(rows_to_dicts(lines(content)))
            for _, content in files(data_dir, pattern)
        )

    events_sql = "SELECT DISTINCT * FROM web_events WHERE event_date = '2025-06-30'"
    counts = {
        "postgres": len(
            run_in_duckdb(get_sql_with_dependencies("active_users_export"), data_dir)
        ),
        "mongodb": len(run_in_duckdb(events_sql, data_dir)),
        "http_api": len(
            run_in_duckdb(get_sql_with_dependencies("api_posts_export"), data_dir)
        ),
        "ftp": count_records(r"sales/[^/]*/sales_20250630\.csv"),
        "csv_files": count_records(r"users/[^/]*/[^/]*\.csv"),
    }
    return [(source, n, "success" if n else "no_data") for source, n in counts.items()]


def document_type_conversion(data_dir):
    def to_utc(text: str) -> str:
        parsed = dt.datetime.fromisoformat(text)
        return (
            (parsed.astimezone(dt.UTC) if parsed.tzinfo else parsed)
            .replace(tzinfo=None)
            .isoformat()
        )

    def iter_extended_json_values(container, path: tuple) -> Iterator[tuple]:
        members = (
            container.items() if isinstance(container, dict) else enumerate(container)
        )
        for key, value in members:
            field_path = (*path, str(key))
            match list(value.items()) if isinstance(value, dict) else None:
                case [("$oid" | "$numberDecimal" as type_key, str(text))]:
                    yield ".".join(field_path), type_key[1:], text
                case [("$date", str(text))]:
                    yield ".".join(field_path), "date", attempt(to_utc, text)
                case [("$binary", {"base64": str(text)})]:
                    yield ".".join(field_path), "binary", text
                case _ if isinstance(value, (dict, list)):
                    yield from iter_extended_json_values(value, field_path)

    for row, body in documents(data_dir, "payments"):
        yield from (
            (row["payload_id"], *field) for field in iter_extended_json_values(body, ())
        )


def near_duplicate_customers(data_dir):
    customers = read_source_rows(data_dir, "crm_customers")
    rows_by_match_key = defaultdict(set)
    for row in customers:
        raw_values = row["email"], row["first_name"], row["last_name"]
        email, *name_parts = ((text or "").strip().lower() for text in raw_values)
        phone = re.sub("[^0-9]", "", row["phone"] or "")
        if re.fullmatch(r"[\w.-]+@[\w.-]+\.\w+", email):
            rows_by_match_key[email].add(row["row_no"])
        if all(name_parts) and len(phone) >= 10:
            rows_by_match_key[(*name_parts, phone[-10:])].add(row["row_no"])
    clusters = {row["row_no"]: {row["row_no"]} for row in customers}
    for matched_rows in rows_by_match_key.values():
        merged = set().union(*[clusters[row_no] for row_no in matched_rows])
        clusters |= dict.fromkeys(merged, merged)
    for row in customers:
        cluster = clusters[row["row_no"]]
        yield row["row_no"], row["customer_id"], min(cluster), len(cluster)


def dated_sales_scan(data_dir):
    for path, content in files(data_dir, r"sales/[^/]*/sales_20250630\.csv"):
        yield from (
            (path, *sale(row), row.get("sale_date"))
            for row in rows_to_dicts(lines(content))
        )


def collection_sizes(data_dir):
    def to_json_value(value):
        if isinstance(value, dict):
            return {
                name: to_json_value(item)
                for name, item in value.items()
                if item is not None
            }
        if isinstance(value, dt.datetime):
            return value.isoformat(timespec="milliseconds")
        return "NaN" if value != value else value

    for name in ("web_events", "feedback_docs"):
        json_options = {"ensure_ascii": False, "separators": (",", ":")}
        json_docs = {
            json.dumps(to_json_value(row), **json_options)
            for row in read_source_rows(data_dir, name)
        }
        yield name, len(json_docs), len(
            "".join(json_docs).replace("1000000000000.0", "1.0E12").encode()
        )


def merge_duplicate_customers(data_dir):
    def parse_date(text):
        formats = "%Y-%m-%d", "%d/%m/%Y", "%d.%m.%Y", "%Y/%m/%d"
        timestamps = (parse_timestamp(text, fmt) for fmt in formats)
        return next((timestamp.date() for timestamp in timestamps if timestamp), None)

    def parse_amount(text):
        decimal_match = re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text)
        is_valid = decimal_match and abs(Decimal(text)) < Decimal("99999999.995")
        return round(Decimal(text), 2) if is_valid else None

    def parse_int(text):
        return integer(re.sub(r"\.0+$", "", text), 32)

    parsers = [
        str,
        str,
        str,
        str.lower,
        str,
        parse_date,
        parse_date,
        parse_int,
        parse_amount,
        parse_int,
        str,
        str,
    ]
    cluster_by_row = {
        row_no: tuple(cluster)
        for row_no, _, *cluster in near_duplicate_customers(data_dir)
    }
    merged = defaultdict(lambda: [None] * len(parsers))
    for row in sorted(
        read_source_rows(data_dir, "crm_customers"), key=lambda row: row["row_no"]
    ):
        row_no, *raw_values, _ = row.values()
        record = merged[cluster_by_row[row_no]]
        for index, (parse, text) in enumerate(zip(parsers, raw_values)):
            if record[index] is None and (text or "").strip():
                record[index] = parse(text.strip())
    return [(*cluster, *record) for cluster, record in merged.items()]


def daily_mart_refresh(data_dir):
    kpi_tables = [
        ({day: metrics for day, *metrics in daily_delivery_kpis(data_dir)}, 3)
    ]
    for job in ("daily_web_kpis", "daily_product_kpis", "daily_analytics_upsert"):
        result = run_in_duckdb(get_sql_with_dependencies(job), data_dir)
        metrics_by_day = {
            day: metrics for day, *metrics in map(dict.values, result.to_pylist())
        }
        kpi_tables.insert(0, (metrics_by_day, result.num_columns - 1))
    for day in set().union(*[metrics_by_day for metrics_by_day, _ in kpi_tables]):
        yield day, *[
            metric
            for metrics_by_day, metric_count in kpi_tables
            for metric in metrics_by_day.get(day, [None] * metric_count)
        ]


def run_reference_sql(job: str, data_dir: str) -> list[dict]:
    return run_in_duckdb(get_sql_with_dependencies(job), data_dir).to_pylist()


def warehouse_dashboard(data_dir):
    def format_month(date_key: int) -> str:
        return f"{date_key // 10000:04}-{date_key // 100 % 100:02}"

    facts = run_reference_sql("fact_orders_load", data_dir)
    sales = defaultdict(list)
    for dimension, panel in {"customer": "country", "product": "category"}.items():
        versions = run_reference_sql(f"dim_{dimension}s_load", data_dir)
        labels = {
            (v[f"{dimension}_id"], v["effective_date"]): v[panel] or None
            for v in versions
        }
        for fact in facts:
            if effective_date := fact[f"{dimension}_since"]:
                label = labels[fact[f"{dimension}_id"], effective_date]
                sales[format_month(fact["date_key"]), panel, label].append(fact)
    for key, group in sales.items():
        yield *key, len({f["order_id"] for f in group}), sum(
            f["total_amount"] for f in group
        )

    reviews = [
        review
        for review in run_reference_sql("fact_feedback_load", data_dir)
        if review["rating"]
    ]
    rating_counts = Counter(
        (format_month(r["date_key"]), "rating", str(int(r["rating"]))) for r in reviews
    )
    yield from ((*key, count, None) for key, count in rating_counts.items())

    monthly_totals = defaultdict(Counter)
    for job in ("daily_analytics_upsert", "daily_product_kpis", "daily_web_kpis"):
        for day in run_reference_sql(job, data_dir):
            metrics = {
                name: n for name, n in day.items() if isinstance(n, (int, Decimal))
            }
            monthly_totals[str(day["analytics_date"])[:7]].update(metrics)
    for day, delivery_count, *_ in daily_delivery_kpis(data_dir):
        monthly_totals[str(day)[:7]]["total_deliveries"] += delivery_count
    for month, totals in monthly_totals.items():
        yield month, "overview", "total_orders", totals["total_orders"], totals[
            "total_revenue"
        ]
        returning_customers = totals["unique_customers"] - totals["new_customers"]
        yield month, "overview", "returning_customers", returning_customers, None
        for (
            label
        ) in "total_products_sold total_page_views total_deliveries new_customers".split():
            yield month, "overview", label, totals[label], None


def order_fulfilment_load(data_dir):
    versions = sorted(
        run_reference_sql("payment_versions", data_dir),
        key=lambda row: row["payload_id"],
    )
    payment_dates = defaultdict(list)
    attempts = defaultdict(set)
    ratings = defaultdict(dict)
    for payment in {version["doc_id"]: version for version in versions}.values():
        if payment["status"] in ("completed", "refunded"):
            payment_dates[payment["order_id"]].append(payment["payment_date"])
    for _, delivery_id, order, _, *times_and_status, _, _ in delivery_files_union(
        data_dir
    ):
        attempts[order].add((delivery_id, *times_and_status))
    for review in read_source_rows(data_dir, "feedback_docs"):
        ratings[review["order_id"]][review["feedback_id"]] = review["rating"]

    def get_earliest(timestamps):
        return min(filter(None, timestamps), default=None)

    for order in run_reference_sql("current_orders", data_dir):
        order_id, ordered_at = order["order_id"], order["order_date"]
        delivered_at = get_earliest(
            time for _, _, time, status in attempts[order_id] if status == "delivered"
        )
        has_valid_times = ordered_at and delivered_at and ordered_at <= delivered_at
        valid_ratings = [
            rating for rating in ratings[order_id].values() if 1 <= (rating or 0) <= 5
        ]
        yield (
            *[
                order_id,
                order["customer_id"],
                ordered_at,
                order["status"],
                get_earliest(payment_dates[order_id]),
            ],
            *[
                len(attempts[order_id]),
                get_earliest(attempt[1] for attempt in attempts[order_id]),
                delivered_at,
            ],
            (
                (delivered_at - ordered_at) // dt.timedelta(minutes=1)
                if has_valid_times
                else None
            ),
            *[
                len(ratings[order_id]),
                sum(valid_ratings) / len(valid_ratings) if valid_ratings else None,
            ],
        )
