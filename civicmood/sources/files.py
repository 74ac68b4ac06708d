"""Landed files, read with the declared schema as a batch or as a stream.

A column whose stored type cannot be read as declared fails the job: Parquet
refuses the conversion, and JSON lines and CSV are read in FAILFAST mode, so
no value is silently turned into NULL.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civicmood.schemas import LEXICON, RAW_COMMENTS, RAW_LISTINGS

FORMATS = ("parquet", "json", "csv")


def _reader(spark: SparkSession, schema: StructType, fmt: str, stream: bool, options: dict | None):
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
    reader = (spark.readStream if stream else spark.read).schema(schema).format(fmt)
    opts: dict = {}
    if fmt in ("json", "csv"):
        opts["mode"] = "FAILFAST"
        opts["timestampFormat"] = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"
    if fmt == "csv":
        # Header names must match the declared columns; bodies may span lines.
        # An unquoted empty field is NULL and a quoted one is '': no text equals the null mark.
        opts.update(nullValue="\u0001", header="true", enforceSchema="false", multiLine="true", escape='"',
                    ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    opts.update(options or {})
    return reader.options(**opts)


def _load(spark: SparkSession, path: str, schema: StructType, fmt: str, stream: bool, options: dict | None) -> DataFrame:
    if fmt == "parquet" and not stream:
        # Parquet would read a column that no file has as NULL.
        absent = set(schema.names) - set(spark.read.options(**(options or {})).parquet(path).columns)
        if absent:
            raise ValueError(f"{path} lacks the columns {sorted(absent)}")
    return _reader(spark, schema, fmt, stream, options).load(path)


def load_listings(spark: SparkSession, path: str, fmt: str = "parquet", stream: bool = False,
                  options: dict | None = None) -> DataFrame:
    """Raw listing rows (one per sighting of a post in one listing of one run)."""
    return _load(spark, path, RAW_LISTINGS, fmt, stream, options)


def load_comments(spark: SparkSession, path: str, fmt: str = "parquet", stream: bool = False,
                  options: dict | None = None) -> DataFrame:
    """Raw comment rows (one per comment per run); bodies keep their white space."""
    return _load(spark, path, RAW_COMMENTS, fmt, stream, options)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet table; with ``schema``, columns missing from older files read as NULL."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path`` in ``schema``; an empty table if nothing is there yet.

    Columns missing from older files read as NULL. Opening twice gives the same.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def load_lexicon_tsv(spark: SparkSession, path: str) -> DataFrame:
    """A published word-valence list: tab-separated ``term``, ``valence``, other columns ignored."""
    raw = spark.read.option("sep", "\t").option("mode", "FAILFAST").csv(path)
    return raw.selectExpr("lower(_c0) AS term", "CAST(_c1 AS DOUBLE) AS valence") \
        .where("term IS NOT NULL AND valence IS NOT NULL") \
        .dropDuplicates(["term"]).select([f.name for f in LEXICON.fields])
