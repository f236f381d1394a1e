"""Readers for landed raw records.

A landing zone is a folder holding one dataset per source table, named after
the table: ``<zone>/shop_orders.parquet`` (a file or a folder of Parquet
files), ``<zone>/shop_orders/`` (a folder of Parquet or of JSON files, one or
more per landing run), or ``<zone>/shop_orders.json`` / ``.jsonl`` (JSON
Lines, or JSON array pages with ``multi_line=True``).
Every read applies the declared raw schema, so nothing is inferred and
typing is identical across formats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.sources import fs
from storelens.sources.schemas import RAW_SCHEMAS


def landed_path(spark: SparkSession, zone: str, table: str) -> tuple[str, str] | None:
    """``(path, format)`` of a landed table in a zone, or None when absent."""
    candidates = [
        (f"{table}.parquet", "parquet"),
        (table, None),
        (f"{table}.jsonl", "json"),
        (f"{table}.json", "json"),
    ]
    for name, fmt in candidates:
        path = fs.join(zone, name)
        if fs.exists(spark, path):
            if fmt is None:
                names = fs.list_names(spark, path)
                is_json = any(n.endswith((".json", ".jsonl")) for n in names)
                fmt = "json" if is_json else "parquet"
            return path, fmt
    return None


def read_landed(
    spark: SparkSession,
    zone: str,
    table: str,
    multi_line: bool = False,
) -> DataFrame:
    """Read a landed table with its declared schema.

    JSON is read with ``FAILFAST``: a malformed page aborts the read instead
    of silently producing NULL rows. Raises ``FileNotFoundError`` when the
    table was never landed; see ``read_landed_optional``.
    """
    found = landed_path(spark, zone, table)
    if found is None:
        raise FileNotFoundError(f"no landed data for {table!r} under {zone}")
    path, fmt = found
    schema = RAW_SCHEMAS[table]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if multi_line:
        reader = reader.option("multiLine", "true")
    return reader.json(path)


def read_landed_optional(spark: SparkSession, zone: str, table: str) -> DataFrame | None:
    """Like ``read_landed``, but None when the table was never landed."""
    if landed_path(spark, zone, table) is None:
        return None
    return read_landed(spark, zone, table)


def empty_landed(spark: SparkSession, table: str) -> DataFrame:
    """An empty DataFrame with a landed table's raw schema."""
    return spark.createDataFrame([], RAW_SCHEMAS[table])


def read_landed_or_empty(spark: SparkSession, zone: str, table: str) -> DataFrame:
    df = read_landed_optional(spark, zone, table)
    return df if df is not None else empty_landed(spark, table)
