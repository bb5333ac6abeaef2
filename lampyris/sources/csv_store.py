"""The CSV store: headed, comma-separated readings files named by their time interval.

Store files are named ``store-<start>-<end>.csv`` with both times as yyyyMMddHHmmss.
Fields containing commas or quotes are quoted, inner quotes doubled; an empty field is
null; times are ``yyyy-MM-dd HH:mm:ss``. Texts are kept exactly as written, so a lamp
named '000123' keeps its zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampyris import schema
from lampyris.functions.times import COMPACT, DASHED, ntz, parse_strict
from lampyris.functions.values import conform, parse_decimal

# The last path segment of a store file, capturing its start and end.
STORE_FILE = r"^store-(\d{14})-(\d{14})\.csv$"

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

# Reading whole files also tells empty texts from nulls (a quoted field from an empty one) and
# keeps line breaks inside quotes; no text equals the value that stands for null.
FILE_OPTIONS = {**CSV_OPTIONS, "header": "true", "multiLine": "true", "lineSep": "\n", "nullValue": "\0"}

RAW = T.StructType([T.StructField(name, T.StringType()) for name, _ in schema.CSV_COLUMNS])
# Holds a line whose number of fields is not that of the header.
MISCOUNTED = "_miscounted"


def file_name(path) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"[^/]*$", 0)


def with_interval(files: DataFrame, path: str = "path") -> DataFrame:
    """Store files among ``files`` with ``file_start`` and ``file_end`` from their names."""
    name = file_name(path)
    start = parse_strict(F.regexp_extract(name, STORE_FILE, 1), COMPACT)
    end = parse_strict(F.regexp_extract(name, STORE_FILE, 2), COMPACT)
    return (
        files.where(name.rlike(STORE_FILE))
        .withColumn("file_start", start)
        .withColumn("file_end", end)
        .where(F.col("file_start").isNotNull() & F.col("file_end").isNotNull())
    )


def overlapping(files: DataFrame, start, end) -> DataFrame:
    """Files whose interval overlaps ``[start, end)``: file_end > start and file_start < end."""
    return files.where((F.col("file_end") > ntz(start)) & (F.col("file_start") < ntz(end)))


def typed_columns() -> dict[str, Column]:
    """The typed value of each readings column, from text columns named as in the file header."""
    columns = {}
    for header, column in schema.CSV_COLUMNS:
        text = F.col(header)
        if column in ("zone_path", "lamp"):
            columns[column] = text
        elif column in ("event_time", "update_time"):
            columns[column] = parse_strict(text, DASHED)
        else:
            columns[column] = conform(parse_decimal(text), schema.METRIC_TYPES[column])
    return columns


def typed(raw: DataFrame, keep=()) -> DataFrame:
    """Text columns named as in the file header to typed readings columns."""
    return raw.select(*keep, *[value.alias(column) for column, value in typed_columns().items()])


def store_lines(lines: DataFrame) -> DataFrame:
    """Those of the text lines (path, line_no, line) that belong to files named like store files."""
    return lines.where(file_name("path").rlike(STORE_FILE))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Readings from store files given as text lines (path, line_no, line).

    Only files named like store files count; line 1 is the header and empty lines are
    skipped. Each data line becomes one row with its path.
    """
    return typed(_split(lines, RAW), keep=("path",))


def _split(lines: DataFrame, fields: T.StructType, **options: str) -> DataFrame:
    """The data lines of store files with their text fields."""
    data = store_lines(lines).where((F.col("line_no") > 1) & (F.col("line") != ""))
    parsed = F.from_csv(F.col("line"), fields.simpleString(), {**CSV_OPTIONS, **options})
    return data.withColumn("f", parsed).select("path", "line_no", "line", "f.*")


def checked_lines(lines: DataFrame) -> DataFrame:
    """Data lines as typed readings, with the ``reason`` why a line can't be stored as it is, or null.

    A line is refused for a wrong number of fields, a missing key column, or a time or number
    that can't be read or does not fit its column.
    """
    raw = _split(lines, T.StructType([*RAW, T.StructField(MISCOUNTED, T.StringType())]), columnNameOfCorruptRecord=MISCOUNTED)
    values = typed_columns()
    reasons = [F.when(F.col(MISCOUNTED).isNotNull(), "field_count")]
    for header, column in schema.CSV_COLUMNS:
        if column in schema.READING_KEY:
            reasons.append(F.when(F.col(header).isNull(), f"no_{column}"))
        reasons.append(F.when(F.col(header).isNotNull() & values[column].isNull(), f"unreadable_{column}"))
    return typed(raw.withColumn("reason", F.coalesce(*reasons)), keep=("path", "line_no", "line", "reason"))


def list_files(spark: SparkSession, folder: str, pattern: str = "store-*.csv") -> DataFrame:
    """Paths of the files under ``folder`` matching a glob; file contents are not read."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(folder)
    return found.select("path")


def read_files(spark: SparkSession, paths, keep=("path",)) -> DataFrame:
    """Typed readings from the given store files, with their file's path.

    ``keep`` may also name ``file_name``, and ``line``, which ascends within each file.
    """
    if not paths:
        raw = spark.createDataFrame([], RAW).withColumns({c: F.lit(None).cast("string") for c in ("path", "file_name", "line")})
        return typed(raw, keep=keep)
    raw = spark.read.schema(RAW).options(**FILE_OPTIONS).csv(list(paths))
    origin = {"path": F.col("_metadata.file_path"), "file_name": F.col("_metadata.file_name"), "line": F.monotonically_increasing_id()}
    return typed(raw.withColumns(origin), keep=keep)


def read_window(spark: SparkSession, folder: str, start, end, keep=("path",)) -> DataFrame:
    """Readings from only the store files whose interval overlaps ``[start, end)``.

    The file list comes from the file names alone and is bounded by the number of files;
    only the chosen files are opened.
    """
    chosen = overlapping(with_interval(list_files(spark, folder)), start, end)
    paths = [r["path"] for r in chosen.select("path").collect()]
    return read_files(spark, paths, keep)
