"""Small helpers shared by the operators: reading tables and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storelens.plans.workspace import new_workspace, shared_dir

#: Rows handled at a time inside a task, so that memory follows a few
#: hundred documents and not Spark's larger Arrow batches.
SLICE_ROWS = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def column_slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[list[list]]:
    """The columns of each slice of the batches, as Python lists."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield [column.to_pylist() for column in part.columns]


def map_slices(
    frame: DataFrame, run: Callable[[Iterator[list[list]]], Iterator[tuple]], schema: str, rows: int = SLICE_ROWS
) -> DataFrame:
    """Apply a function to slices of rows inside the tasks.

    ``run`` is called once per task with an iterator over slices, each a list
    of columns, and yields tuples with one sequence per output column.
    """
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for made in run(column_slices(batches, rows)):
            arrays = [pa.array(values, type=field.type) for values, field in zip(made, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=kinds.names)

    return frame.mapInArrow(task, schema)


def settle(frame: DataFrame) -> DataFrame:
    """Compute the rows once and keep them in the shared checkpoint folder,
    so later steps neither repeat the work nor depend on one executor."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame, name: str) -> DataFrame:
    """Like ``settle``, as a Parquet table: smaller, and read by column."""
    path = new_workspace(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
