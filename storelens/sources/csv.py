"""CSV export for ad platforms and spreadsheets.

Lines are formatted with built-in expressions, so quoting follows one exact
rule: a field is quoted when it holds a comma, a quote, a line break, or
leading or trailing white space, or when it is the empty string; quotes
inside are doubled; NULL is an empty, unquoted field. Every part file starts
with the header line, so the folder can be read as one CSV dataset and each
file can be uploaded on its own. Files are written by the tasks that
produce the rows, never funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NEEDS_QUOTES = r'[",\r\n]|^\s|\s$'
# Marker that never occurs in data: makes only unquoted empty fields NULL
# when reading back, so a quoted empty field stays ''.
_NO_VALUE = "\u0001"


def csv_field(c: Column) -> Column:
    """One CSV field: quoted and escaped when needed, NULL as nothing."""
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return (
        F.when(text.isNull(), F.lit(""))
        .when((text == F.lit("")) | text.rlike(NEEDS_QUOTES), quoted)
        .otherwise(text)
    )


def csv_lines(df: DataFrame) -> DataFrame:
    """The rows of ``df`` as CSV lines in a single ``value`` column."""
    return df.select(F.concat_ws(",", *[csv_field(F.col(c)) for c in df.columns]).alias("value"))


def _header_line(columns: list[str]) -> str:
    def field(name: str) -> str:
        if name == "" or any(ch in name for ch in ',"\r\n') or name != name.strip():
            return '"' + name.replace('"', '""') + '"'
        return name

    return ",".join(field(c) for c in columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of UTF-8 CSV files, each with the header line."""
    header = F.lit(_header_line(df.columns))
    # The lower 33 bits of this id count the rows of a task, and each task
    # writes one file as long as no record limit splits it.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = csv_lines(df).select(F.concat(F.when(first, F.concat(header, F.lit("\n"))).otherwise(""), "value").alias("value"))
    options = {"encoding": "UTF-8", "maxRecordsPerFile": "0"}
    lines.write.mode("errorifexists").options(**options).text(path)
    if df.sparkSession.read.text(path).isEmpty():
        df.sparkSession.range(1).select(header.alias("value")).write.mode("append").options(**options).text(path)


CSV_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _NO_VALUE,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "pathGlobFilter": "part-*",
}


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` back as text columns."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
