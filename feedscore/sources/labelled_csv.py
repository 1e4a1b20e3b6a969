"""Labelled CSV input: ``label,text`` files with a header line.

Two entry points share one set of rules:

- ``read_labelled_csv`` reads CSV files with the fixed schema ``(label DOUBLE, text STRING)``
  through Spark's CSV reader, dropping malformed rows and rows with a null value.
- ``parse_csv_lines`` applies the same grammar to a table of raw lines
  ``(file_name, line_no, line)``, which keeps line numbers and can say why a line is dropped.

Grammar of a data line: fields are split at commas outside double quotes; a quoted field may
hold commas, and ``""`` inside it stands for one quote. A line is kept when it has exactly two
fields, the first is a decimal number and the second is non-empty after unquoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "label DOUBLE, text STRING"
# Stands for a comma between fields while a line is split; no text file holds it.
FIELD_BREAK = "\x00,\x00"
QUOTED = r'(?s)^"(.*)"\z'
NUMBER = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"

#: Options under which Spark's CSV files have one column, the line as written.
WHOLE_LINES = {"sep": "\x01", "quote": "\x00", "escape": "\x00", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}

REASONS = ("blank", "unterminated_quote", "field_count", "bad_label", "empty_text")


def _fields(line):
    """Splits at the commas outside quotes: every second piece between quotes is outside."""
    pieces = F.transform(F.split(line, '"', -1), lambda piece, i: F.when(
        i % 2 == 0, F.replace(piece, F.lit(","), F.lit(FIELD_BREAK))).otherwise(piece))
    return F.split(F.array_join(pieces, '"'), FIELD_BREAK, -1)


def _unquote(field):
    inner = F.regexp_extract(field, QUOTED, 1)
    return F.when(field.rlike(QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_line(line):
    """Struct ``(label, text, reason)`` of one CSV data line; reason is null when kept."""
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    fields = _fields(line)
    label_text = _unquote(F.get(fields, 0))
    text = _unquote(F.get(fields, 1))
    reason = (
        F.when(line == "", "blank")
        .when(quotes % 2 == 1, "unterminated_quote")
        .when(F.size(fields) != 2, "field_count")
        .when(~label_text.rlike(NUMBER), "bad_label")
        .when(text == "", "empty_text")
    )
    return F.struct(
        F.when(reason.isNull(), label_text.try_cast("double")).alias("label"),
        F.when(reason.isNull(), text).alias("text"),
        reason.alias("reason"),
    )


def _parsed(lines: DataFrame) -> DataFrame:
    data = lines.where(F.col("line_no") > 1)
    return data.withColumn("parsed", parse_line(F.col("line")))


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Kept data lines: ``file_name, line_no, label, text`` (line 1 of a file is its header)."""
    return _parsed(lines).where(F.col("parsed.reason").isNull()).select(
        "file_name", "line_no", F.col("parsed.label").alias("label"), F.col("parsed.text").alias("text")
    )


def rejected_csv_lines(lines: DataFrame) -> DataFrame:
    """Dropped data lines with the first reason that applies."""
    return _parsed(lines).where(F.col("parsed.reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("parsed.reason").alias("reason")
    )


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads labelled CSV files with a header and the fixed schema.

    Malformed rows are dropped by the reader; rows whose label or text is null (an empty
    field, a label alone) are dropped here. Each row keeps the name of its file.
    """
    df = (
        spark.read.schema(SCHEMA)
        .option("header", True)
        .option("mode", "DROPMALFORMED")
        .option("escape", '"')
        .option("multiLine", False)
        .csv(path)
    )
    return df.where(F.col("label").isNotNull() & F.col("text").isNotNull()).select(
        "label", "text", F.col("_metadata.file_name").alias("file_name")
    )


def write_csv_lines(lines: DataFrame, path: str) -> str:
    """Writes ``lines`` (file_name, line_no, line) as CSV files and returns ``path``.

    Every file is a folder ``file_name=<name>`` of parts that follow each other in line order and
    have the header each, so that many tasks write and read one large file.
    """
    header = "label,text"
    (lines.where("line_no > 1").repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
     .select("file_name", F.col("line").alias(header))
     .write.partitionBy("file_name").options(header=True, emptyValue="", **WHOLE_LINES).csv(path))
    return path


def write_labelled_csv(rows: DataFrame, path: str) -> None:
    """Writes ``label, text`` rows as CSV files that ``read_labelled_csv_lines`` gives back exactly.

    Every text is quoted, so spaces, commas and quotes last; texts hold no line breaks.
    """
    quoted = F.replace("text", F.lit('"'), F.lit('""'))
    line = F.concat(F.col("label").cast("string"), F.lit(',"'), quoted, F.lit('"'))
    rows.select(line.alias("label,text")).write.options(header=True, **WHOLE_LINES).csv(path)


def read_labelled_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Reads labelled CSV files line by line and keeps the lines that the grammar accepts.

    The first line of every file is its header and is skipped, whatever it holds. Returns
    ``label, text, file_name``.
    """
    raw = spark.read.schema("line STRING").options(header=True, **WHOLE_LINES).csv(path).select(
        F.coalesce("line", F.lit("")).alias("line"), F.col("_metadata.file_name").alias("file_name"))
    parsed = raw.withColumn("parsed", parse_line(F.col("line")))
    return parsed.where(F.col("parsed.reason").isNull()).select(
        F.col("parsed.label").alias("label"), F.col("parsed.text").alias("text"), "file_name"
    )
