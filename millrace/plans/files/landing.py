"""List and audit files across the landing directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.tables import RUN_DATE, landed_files
from millrace.quality.files import check_field_counts
from millrace.sinks.exports import export_json
from millrace.sources.contents import FileContents
from millrace.sources.delimited import read_delimited
from millrace.sources.files import build_manifest
from millrace.storage import resolve_output_dir


def report_skipped(
    contents: FileContents, dataset_name: str, output_dir: str | None, run_date: dt.date
) -> None:
    """Export a report of a dataset's unreadable files and the reason each was skipped."""
    output_path = resolve_output_dir(contents.rows.sparkSession, output_dir)
    export_json(
        contents.skipped_files(),
        f"{output_path}/skipped_files/{dataset_name}",
        run_date,
    )


def file_manifest(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """List every landed file with its name, date, size, timestamp and row count."""
    return build_manifest(landed_files(spark, data_dir, "**", landing_dir))


def csv_bad_line_report(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Count each CSV file's records with the expected, too few or too many fields.

    Records with too many fields are exported as rejected records.
    """
    files = landed_files(spark, data_dir, "{deliveries,sales}/**.csv", landing_dir)
    contents = read_delimited(files, allow_repeated_names=True)
    rejected = contents.surplus_records().select("file_path", "record_no", "raw")
    export_json(
        rejected, f"{resolve_output_dir(spark, output_dir)}/rejected_records", run_date
    )
    return check_field_counts(contents)
