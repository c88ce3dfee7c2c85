"""Generate synthetic landed files in every format, many of them deliberately corrupted."""

import bz2
import csv
import datetime as dt
import gzip
import io
import json
import random
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape

TEXTS = ["tea", " Чай ", 'a "b", c;d|e', "two\nlines", "cr\r\nlf", "<&>"]
TEXTS += ["NA", "N/A", "null", "", "\\"]
INTEGERS = [
    "1",
    "2",
    "+7",
    "-3",
    "007",
    "3.0",
    " 4",
    "two",
    "3000000000",
    "9" * 20,
    "",
    "NA",
]
PRICES = ["1.005", "2.675", "-2.675", "10", "1e2", "nan", "inf", "free", ""]
TIMES = [
    *[
        "2025-06-25 12:00:00",
        "2025-06-25 12:00:01",
        "2025-06-25 12:47:59",
        "2025-06-26 00:30:00",
    ],
    *[
        "2025-03-30 02:30:00",
        "2025-06-26",
        "2025-06-31 10:00:00",
        "2025-06-26T10:00:00",
        "",
        "N/A",
    ],
]
DELIVERY_COLUMN_VALUES = {
    "delivery_id": INTEGERS,
    "order_id": INTEGERS,
    "courier_id": INTEGERS,
    "pickup_time": TIMES,
    "delivery_time": TIMES,
    "status": ["delivered", "delivered", "failed", "Delivered", "NA", ""],
    "delivery_duration_minutes": INTEGERS,
    "note": TEXTS,
}
SALE_COLUMN_VALUES = {
    "transaction_id": TEXTS,
    "product_name": TEXTS,
    "quantity": INTEGERS,
    "price": PRICES,
}
CATALOG_COLUMN_VALUES = {
    "product_id": INTEGERS,
    "product_name": TEXTS,
    "category": TEXTS,
    "price": PRICES,
    "supplier": TEXTS,
    "in_stock": ["true", "FALSE", "yes", "1", ""],
}

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_zip(members: Mapping[str, bytes | str]) -> bytes:
    """Build a ZIP archive containing the members in the given order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence]], inline_strings: bool = False
) -> bytes:
    """Build an ``.xlsx`` workbook. Worksheet parts are numbered in reverse sheet order."""
    shared_strings = []
    parts = {}
    sheet_entries = ""
    relationships = ""

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            type_attr = ' t="b"' if isinstance(value, bool) else ""
            return f'<c r="{address}"{type_attr}><v>{value + 0}</v></c>'
        text = '<t xml:space="preserve">' + escape(value, {"\r": "&#13;"}) + "</t>"
        if inline_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    for index, (name, rows) in enumerate(sheets.items()):
        sheet_path = f"worksheets/sheet{len(sheets) - index}.xml"
        rows_xml = ""
        for row_no, row in enumerate(rows, start=1):
            cells = [
                render_cell(f"{chr(65 + n)}{row_no}", v)
                for n, v in enumerate(row)
                if v is not None
            ]
            rows_xml += f'<row r="{row_no}">{"".join(cells)}</row>'
        parts[f"xl/{sheet_path}"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheet_entries += f'<sheet name="{name}" sheetId="{index + 1}" r:id="r{index}"/>'
        relationships += f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{sheet_path}"/>'
    relationships += f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
    parts["xl/sharedStrings.xml"] = (
        f"<sst {_SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>"
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships}</Relationships>"
    )
    sheets_xml = f"<sheets>{sheet_entries}</sheets>"
    parts["xl/workbook.xml"] = (
        f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{sheets_xml}</workbook>'
    )
    return build_zip(parts)


def generate_edge_case_files(rng: random.Random, emails: Sequence[str]) -> list[dict]:
    """Generate random rows for the ``landed_files`` table."""

    def generate_sales_file(delimiter: str = ",") -> bytes:
        timestamp_cols = rng.sample(
            ["sale_date", "timestamp", "date", "updated_at", "Sale_Date", "x"], 2
        )
        return _generate_delimited_file(
            rng, SALE_COLUMN_VALUES | dict.fromkeys(timestamp_cols, TIMES), delimiter
        )

    user_column_values = {
        "user_id": INTEGERS,
        "email": [*emails, "only@file.test"],
        "full_name": TEXTS,
    }
    files = {"sales/readme": b"no type"}
    for directory in ("deliveries/d0", "sales/s 0", "users/o0"):
        files |= {
            f"{directory}/2024/log_123456789.csv": b"status\nlost\n",
            f"{directory}/named_twice.csv": b"status,email,price,status\na,b,1,c\n",
            f"{directory}/not_utf8.csv": "status,email\nнет,нет\n".encode("cp1251"),
        }
    for day in ("20250623", "20250630", "20250631"):
        for site in range(6):
            log_prefix = f"deliveries/d{site % 2}/delivery_logs_{day}.{site}"
            sales_prefix = f"sales/s {site}/sales_{day}"
            catalog_prefix = f"suppliers/p{site}/catalog_{day}"
            member_names = rng.sample(["z.csv", "sales.csv", "a.csv"], site % 4)
            members = {name: generate_sales_file() for name in member_names}
            inline_strings = site % 2 == 0
            encoding = rng.choice(["utf-8", "utf-8-sig", "cp1251"])
            files |= {
                f"{log_prefix}.csv": _generate_delimited_file(
                    rng, DELIVERY_COLUMN_VALUES
                ),
                f"{log_prefix}.csv.gz": gzip.compress(
                    _generate_delimited_file(rng, DELIVERY_COLUMN_VALUES)
                ),
                f"{log_prefix}.csv.bz2": bz2.compress(
                    _generate_delimited_file(rng, DELIVERY_COLUMN_VALUES)
                ),
                f"{sales_prefix}.csv": generate_sales_file(),
                f"{sales_prefix}.tsv": generate_sales_file("\t"),
                f"{sales_prefix}.txt": generate_sales_file(),
                f"{sales_prefix}.zip": build_zip(members),
                f"{sales_prefix}.json": _generate_json_file(rng),
                f"{sales_prefix}.xlsx": build_workbook(
                    {"June": _generate_sheet(rng), "Notes": _generate_sheet(rng)},
                    inline_strings,
                ),
                f"users/o{site}/users_{day}.csv": _generate_delimited_file(
                    rng, user_column_values
                ),
                f"{catalog_prefix}.csv": _generate_delimited_file(
                    rng, CATALOG_COLUMN_VALUES, ",;\t|:;"[site], encoding
                ),
            }

    def maybe_corrupt(content: bytes) -> bytes | None:
        return rng.choice(
            [content] * 14 + [None, b"", content[: len(content) * 2 // 3]]
        )

    modified_times = [
        dt.datetime(2025, 6, 23, 23, 59),
        dt.datetime(2025, 6, 24),
        dt.datetime(2025, 7, 2),
    ]
    return [
        {
            "file_path": path,
            "modified_at": rng.choice(modified_times),
            "file_bytes": maybe_corrupt(content),
        }
        for path, content in files.items()
    ]


def _generate_delimited_file(
    rng: random.Random, column_values: dict, delimiter: str = ",", encoding: str = ""
) -> bytes:
    header = rng.sample(list(column_values), len(column_values) - (rng.random() < 0.3))
    header += header[:1] * (rng.random() < 0.1)
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, delimiter=delimiter, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerows([[]] * rng.randrange(2) + [header])
    for _ in range(rng.choice([0, 1, 2, 9, 9, 20])):
        record = [rng.choice(column_values[name]) for name in header]
        writer.writerow(rng.choice([record] * 15 + [record[:2], [*record, ""], []]))
    content = buffer.getvalue().rstrip(rng.choice(["", "\r\n"]))
    return content.encode(
        encoding or rng.choice(["utf-8"] * 7 + ["utf-8-sig"] * 2 + ["cp1251"])
    )


def _generate_json_file(rng: random.Random) -> bytes:
    def generate_sale() -> dict:
        values = [*TEXTS[:5], 3, -1, 3.0, 2.675, 10**20, "12", True, None, [1], {}]
        payment = {"method": rng.choice(values), "till": {"number": rng.choice(values)}}
        fields = {
            name: rng.choice(values)
            for name in rng.sample([*SALE_COLUMN_VALUES, "sale_date"], 4)
        }
        return fields | {"payment": rng.choice([payment, payment, "cash", None])}

    records = [
        rng.choice(
            [
                generate_sale(),
                generate_sale(),
                generate_sale(),
                {},
                7,
                None,
                [generate_sale()],
            ]
        )
        for _ in range(9)
    ]
    document = rng.choice(
        [records, records, records, generate_sale(), [], "text", None]
    )
    return json.dumps(
        document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    ).encode()


def _generate_sheet(rng: random.Random) -> list[list]:
    values = [*TEXTS[:7], 3, -1, 3.0, 2.675, 1e21, "12", True, None, None]
    rows = [
        [rng.choice(values) for _ in range(rng.choice([0, 5, 5, 6]))] for _ in range(8)
    ]
    return [rng.sample([*SALE_COLUMN_VALUES, "sale_date", None], 5), *rows]
