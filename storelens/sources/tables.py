"""Warehouse tables with replace-after-success semantics.

A table is a folder of numbered versions, ``<table>/v=00000001/<part>/``,
each a complete Parquet snapshot. A new version becomes current only when
its ``_COMMITTED`` marker exists, which is written after every part has
been written, so a failed or interrupted job never leaves a half-written
current table, and readers never see one. Merging jobs keep side parts in
the same version (for example the log of merged landing runs), so data and
bookkeeping always change together.

A commit removes nothing, so DataFrames read from earlier versions stay
usable. ``VersionedTable.trim`` removes old versions that the same run (one
process) committed; streams call it, so their micro-batches do not pile up full
copies of the state. Versions written by earlier runs are never removed here;
that is a retention decision for the operator of the warehouse.

State that merges and streams keep is stored as its changes instead, since it
would be costly to write whole each time: see ``ChangeTable``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storelens.sources import fs

MARKER = "_COMMITTED"
DATA = "data"

# Versions committed by this process, per table folder: the only versions
# this library ever removes.
_COMMITTED_HERE: dict[str, list[int]] = {}


def _version_name(n: int) -> str:
    return f"v={n:08d}"


@dataclass
class VersionedTable:
    """A warehouse table stored as committed Parquet versions."""

    spark: SparkSession
    path: str

    def _versions(self) -> list[int]:
        names = fs.list_names(self.spark, self.path)
        return sorted(int(name[2:]) for name in names if name.startswith("v="))

    def current_version(self) -> int | None:
        """The newest committed version (newest first, so usually one probe)."""
        for n in reversed(self._versions()):
            if fs.exists(self.spark, fs.join(self.path, _version_name(n), MARKER)):
                return n
        return None

    def exists(self) -> bool:
        return self.current_version() is not None

    def version_path(self, n: int, part: str = DATA) -> str:
        return fs.join(self.path, _version_name(n), part)

    def read(self, part: str = DATA, schema: StructType | None = None) -> DataFrame | None:
        """The current version's part, or None when nothing was committed.

        With ``schema``, an absent table reads as an empty DataFrame.
        """
        n = self.current_version()
        if n is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.version_path(n, part))

    def commit(self, parts: dict[str, DataFrame], skip_empty: bool = False, count_part: str = DATA) -> int | None:
        """Write every part into a new version, then mark it committed.

        Returns the number of rows in ``count_part`` (read from Parquet
        footers, without recomputing the plan). With ``skip_empty`` and an
        empty ``count_part``, nothing is committed, the previous version stays
        current, and None is returned.
        """
        existing = self._versions()
        n = (existing[-1] if existing else 0) + 1
        for name, frame in parts.items():
            frame.write.mode("errorifexists").parquet(self.version_path(n, name))
        rows = 0
        if count_part in parts:
            written = self.spark.read.schema(parts[count_part].schema).parquet(self.version_path(n, count_part))
            rows = written.count()
        if skip_empty and rows == 0:
            fs.remove_own(self.spark, fs.join(self.path, _version_name(n)))
            return None
        fs.touch(self.spark, fs.join(self.path, _version_name(n), MARKER))
        _COMMITTED_HERE.setdefault(self.path, []).append(n)
        return rows

    def trim(self, keep: int = 2) -> None:
        """Remove the versions this process committed, but for its last ``keep``."""
        if keep < 1:
            raise ValueError("the current version must stay")
        own = _COMMITTED_HERE.get(self.path, [])
        for old in own[:-keep]:
            fs.remove_own(self.spark, fs.join(self.path, _version_name(old)))
        own[:] = own[-keep:]


def replace_table(
    spark: SparkSession,
    path: str,
    df: DataFrame,
    skip_empty: bool = True,
) -> int | None:
    """Replace a table's content with ``df`` once it is completely written.

    With ``skip_empty`` (the default), an empty result leaves the old table in
    place and returns None; otherwise returns the rows written.
    """
    return VersionedTable(spark, path).commit({DATA: df}, skip_empty=skip_empty)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """Current content of a table; None (or empty with ``schema``) when absent."""
    return VersionedTable(spark, path).read(DATA, schema)


@dataclass(frozen=True)
class Change:
    """One committed change set of a ``ChangeTable``."""

    number: int
    base: bool  # replaces every change set before it
    mark: int  # the caller's own number, such as a stream's batch id


@dataclass
class ChangeTable:
    """A table kept as the changes merged into it: ``<table>/change-00000001/<part>/``.

    Merging writes one new folder and touches no earlier file, so it costs in
    proportion to the new rows. Readers take all change sets together and pick
    what counts, such as the latest version per key. A change set counts once
    its entry in ``<table>/log/`` exists, which is made after all its parts are
    written. ``compact`` writes a change set that stands for all before it;
    call it when reading many small ones becomes slow. Folders that it makes
    obsolete stay until the operator of the warehouse removes them.
    """

    spark: SparkSession
    path: str

    def changes(self) -> list[Change]:
        """The change sets that count, oldest first."""
        found: list[Change] = []
        for name in fs.list_names(self.spark, fs.join(self.path, "log")):
            number, kind, mark = name.split(".")
            change = Change(int(number), kind == "base", int(mark))
            found = [change] if change.base else [*found, change]
        return found

    def last_mark(self) -> int:
        """The newest mark, or -1 when there is none."""
        return max((change.mark for change in self.changes()), default=-1)

    def read(self, part: str, schema: StructType | str | None = None) -> DataFrame | None:
        """One part of all change sets; without any, None (or empty with ``schema``)."""
        paths = [fs.join(self.path, f"change-{change.number:08d}", part) for change in self.changes()]
        if not paths:
            return None if schema is None else self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*paths)

    def append(self, parts: dict[str, DataFrame], mark: int = -1) -> None:
        """Add a change set made of ``parts``."""
        self._write(parts, "change", mark)

    def compact(self, parts: dict[str, DataFrame]) -> None:
        """Write ``parts``, made from all that ``read`` gives, as the new base."""
        self._write(parts, "base", self.last_mark())

    def _write(self, parts: dict[str, DataFrame], kind: str, mark: int) -> None:
        taken = [int(name[7:]) for name in fs.list_names(self.spark, self.path) if name.startswith("change-")]
        number = max(taken, default=0) + 1
        for name, frame in parts.items():
            frame.write.mode("errorifexists").parquet(fs.join(self.path, f"change-{number:08d}", name))
        fs.touch(self.spark, fs.join(self.path, "log", f"{number:08d}.{kind}.{mark}"))


def register_tables(spark: SparkSession, warehouse_dir: str, tables: list[str] | None = None) -> list[str]:
    """Register the warehouse tables as temporary views named after them, so
    reports can also be written in SQL (``spark.sql("SELECT ... FROM orders")``).

    Absent tables are registered empty with their schema, so queries over
    them return no rows instead of failing. Returns the registered names.
    """
    from storelens.sources.schemas import WAREHOUSE

    names = tables or list(WAREHOUSE)
    for name in names:
        read_table(spark, fs.join(warehouse_dir, name), WAREHOUSE[name]).createOrReplaceTempView(name)
    return names
