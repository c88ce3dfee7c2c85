"""Read a landing folder of mixed file formats, choosing a parser by file extension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when

from millrace.operators.unions import union_by_name
from millrace.sources.archives import unzip
from millrace.sources.contents import FileContents
from millrace.sources.delimited import read_delimited
from millrace.sources.files import file_extension
from millrace.sources.json_files import read_json_files
from millrace.sources.workbooks import read_workbooks

SUPPORTED_TYPES = ("csv", "tsv", "json", "zip", "xlsx")


def read_mixed(files: DataFrame, zip_member: str | None = None) -> FileContents:
    """Parse CSV, TSV, JSON, zipped CSV and Excel files into one set of records.

    Files of any other type are flagged as ``unsupported``. Duplicate column names are allowed; the
    first column with a given name is read.
    """

    def filter_by_extension(*extensions: str) -> DataFrame:
        return files.filter(file_extension().isin(*extensions))

    delimiter = when(file_extension() == "tsv", "\t").otherwise(",")
    parts = [
        read_delimited(
            filter_by_extension("csv", "tsv"), delimiter, allow_repeated_names=True
        ),
        read_delimited(
            unzip(filter_by_extension("zip"), zip_member), allow_repeated_names=True
        ),
        read_json_files(filter_by_extension("json")),
        read_workbooks(filter_by_extension("xlsx")),
    ]
    unsupported = files.filter(~file_extension().isin(*SUPPORTED_TYPES)).select(
        "file_path", lit("unsupported").alias("problem"), lit(0).alias("record_no")
    )
    columns = ["file_path", "problem", "record_no", "header", "fields"]
    return FileContents(
        union_by_name([*(p.rows.select(columns) for p in parts), unsupported])
    )
