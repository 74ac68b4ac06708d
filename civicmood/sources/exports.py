"""Text exports of stored tables that other tools can read without loss.

CSV follows RFC 4180: a header row, values with quotes, separators, line breaks or
outer spaces in quotes, quotes doubled, backslashes plain. NULL is an empty field and
'' a quoted one. JSON has one object per line, with null for NULL. Times are UTC with
microseconds. Files are split by task; a CSV file is read whole by one task because
values may span lines, so it is kept to a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
ROWS_PER_FILE = 1_000_000
NULL_MARK = "\ue000no value: this text is never written\ue000"
FORMATS = {
    "csv": {"header": "true", "escape": '"', "timestampFormat": TIME_FORMAT, "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"},
    "json": {"ignoreNullFields": "false", "timestampFormat": TIME_FORMAT},
}
# An unquoted empty field reads as NULL and a quoted one as '' as no text equals the null mark.
READ_OPTIONS = {"csv": {"multiLine": "true", "enforceSchema": "false", "nullValue": NULL_MARK, "mode": "FAILFAST"},
                "json": {"mode": "FAILFAST"}}


def export_table(df: DataFrame, path: str, fmt: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Writes ``df`` as ``csv`` or ``json`` files, in place of an earlier export to the same path."""
    df.write.mode("overwrite").options(**FORMATS[fmt], maxRecordsPerFile=rows_per_file).format(fmt).save(path)


def read_export(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """An export as the table it was made from; a value that does not fit its type fails the job."""
    return spark.read.schema(schema).options(**FORMATS[fmt]).options(**READ_OPTIONS[fmt]).format(fmt).load(path)


def export_stores(posts: DataFrame, comments: DataFrame, path: str) -> None:
    """Writes both tables under ``path`` as ``posts_csv``, ``posts_json``, ``comments_csv`` and ``comments_json``."""
    for name, table in (("posts", posts), ("comments", comments)):
        for fmt in FORMATS:
            export_table(table, f"{path}/{name}_{fmt}", fmt)
