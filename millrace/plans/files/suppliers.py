"""Read supplier catalog files, whose delimiter and encoding vary by file."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.plans.files.landing import report_skipped
from millrace.plans.tables import RUN_DATE, landed_files
from millrace.sources.contents import cast_cells
from millrace.sources.delimited import read_delimited, detect_delimiter
from millrace.sources.files import with_text

FALLBACK_ENCODING = "windows-1251"
CATALOG_SCHEMA = """product_id bigint, product_name string, category string, price double,
    supplier string, in_stock boolean"""


def supplier_catalog_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Read each catalog with its detected encoding and delimiter; report detection failures."""
    catalogs = landed_files(spark, data_dir, "suppliers/**", landing_dir)
    catalogs_with_delimiter = detect_delimiter(with_text(catalogs, FALLBACK_ENCODING))
    contents = read_delimited(
        catalogs_with_delimiter, col("delimiter"), allow_repeated_names=True
    )
    report_skipped(contents, "supplier_catalogs", output_dir, run_date)
    metadata_columns = ["file_encoding", col("delimiter_name").alias("delimiter")]
    return cast_cells(contents.records(), CATALOG_SCHEMA, keep=metadata_columns)
