"""Exported service tables.

Each table lives under one root folder as ``<root>/<name>.parquet`` (a file or
a folder of part files). Tables are read lazily with their declared schema; a
file whose column types differ from the declaration fails the read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kinderlens.schemas import ALL_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class SchemaMismatch(ValueError):
    """A stored column has another type than the declared one."""


def _stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema that all part files share."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as error:
        if "CANNOT_MERGE" in str(error):
            raise SchemaMismatch(f"{path}: part files differ in a column's type") from error
        raise


def check_stored_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Compare the stored column types (footer only, no data read) with the declaration."""
    stored = {f.name: f.dataType for f in _stored_schema(spark, path).fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"{f.name}: missing")
        elif stored[f.name] != f.dataType:
            problems.append(f"{f.name}: stored {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, validate: bool = False) -> DataFrame:
    """Read one exported table with its declared schema."""
    schema = ALL_SCHEMAS[name]
    path = table_path(root, name)
    if validate:
        check_stored_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


@dataclass
class ServiceTables:
    """Lazily read service tables under one root folder.

    Attributes are DataFrames built on first access; building one runs no job.
    Any table can be supplied directly instead (tests, other sources such as
    JDBC), by passing it to the constructor's ``frames``, or read from another
    location through ``paths`` (for instance the activity log as ingested into
    a ``log_date``-partitioned table, so that day filters prune folders).
    """

    spark: SparkSession
    root: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)
    _counts: dict[str, int] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if name in self.paths:
                self.frames[name] = self.spark.read.schema(ALL_SCHEMAS[name]).parquet(self.paths[name])
            elif self.root is None:
                raise KeyError(f"table {name!r} was not supplied and no root folder is set")
            else:
                self.frames[name] = read_table(self.spark, self.root, name)
        return self.frames[name]

    def row_count(self, name: str) -> int:
        """Rows of a table, counted once per job. For Parquet the count comes from file
        footers, so it is cheap; it is used to decide which dimensions may be broadcast."""
        if name not in self._counts:
            self._counts[name] = self.table(name).count()
        return self._counts[name]

    @property
    def countries(self) -> DataFrame:
        return self.table("countries")

    @property
    def centers(self) -> DataFrame:
        return self.table("centers")

    @property
    def center_addresses(self) -> DataFrame:
        return self.table("center_addresses")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def center_admins(self) -> DataFrame:
        return self.table("center_admins")

    @property
    def teachers(self) -> DataFrame:
        return self.table("teachers")

    @property
    def parents(self) -> DataFrame:
        return self.table("parents")

    @property
    def employments(self) -> DataFrame:
        return self.table("employments")

    @property
    def children(self) -> DataFrame:
        return self.table("children")

    @property
    def enrollments(self) -> DataFrame:
        return self.table("enrollments")

    @property
    def push_devices(self) -> DataFrame:
        return self.table("push_devices")

    @property
    def activity_log(self) -> DataFrame:
        return self.table("activity_log")


def load_tables(spark: SparkSession, root: str, paths: dict[str, str] | None = None) -> ServiceTables:
    """Tables under ``root``; ``paths`` reads some of them from elsewhere (e.g. the ingested log)."""
    return ServiceTables(spark, root, paths=dict(paths or {}))
