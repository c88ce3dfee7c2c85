"""Synthetic texts and tables for tests, including edge cases."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support.tables import make_partitioned_df

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}
SYLLABLES = "ka lo mi ne su ta ri po an el é ün".split()


def generate_prose(
    seed: int, num_words: int = 80, syllables: list[str] = SYLLABLES
) -> str:
    """Generate deterministic multiline text from random syllables."""
    rng = random.Random(seed)
    separators = [" "] * 20 + [", ", ". ", ".\n"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(word + rng.choice(separators) for word in words).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "Two Words",
    "12 345 !?",
    "it's  they'll\n\n  we've\t\ttabs \n",
    "no break wide\x1cseparator\x85next\x00nul",
    "日本語のテキスト 😀😀 Ünïcödé İSTANBUL ǅ",
    "<|endoftext|> # * $ % & | < >",
    "same line\nother\nsame line\n\n \nsame line\r\nsame line",
    "z" * 5000,
    "again " * 900,
    generate_prose(0, 40_000),
]
# The edge-case texts, plus a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, generate_prose(50))] * 2,
    (50, generate_prose(51)),
    (None, generate_prose(52)),
    (None, None),
]


def make_documents_df(rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of document IDs and texts."""
    return make_partitioned_df("doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns set to the literal ``own`` to test column name collisions."""
    return df.withColumns(dict.fromkeys(column_names, lit("own")))


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    """Write every corpus table as Parquet; omitted tables are written with no rows."""
    for name, column_types in SCHEMAS.items():
        records = [
            dict(zip(column_types, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)
