"""Reading service tables straight from the operational database.

A table is split into ``num_partitions`` range reads on its numeric ``id``, so
the read runs in parallel on the executors instead of one cursor. Parallel
reads do not share one transaction: for a consistent month-end report, read a
staged export (see ``load_service_tables`` in ``kinderlens.plans.quality``) instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinderlens.schemas import ALL_SCHEMAS


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    options: dict[str, str] | None = None,
    source_table: str | None = None,
    num_partitions: int = 16,
    partition_column: str = "id",
) -> DataFrame:
    """Read ``source_table`` (default ``name``) and cast it to the declared schema of ``name``.

    The id range is found with a MIN/MAX aggregate that Spark pushes down to
    the database, then the table is read as ``num_partitions`` parallel range
    scans on that column. Filters and simple aggregates (such as the row count
    used to decide broadcasts) are pushed down as well.
    """
    opts = {"url": url, "dbtable": source_table or name, **(options or {})}
    schema = ALL_SCHEMAS[name]
    probe = spark.read.format("jdbc").options(**opts).option("pushDownAggregate", "true").load()
    actual = {c.lower(): c for c in probe.columns}
    reader = spark.read.format("jdbc").options(**opts).option("pushDownAggregate", "true")
    key = actual.get(partition_column.lower())
    if key is not None:
        bounds = probe.agg(F.min(F.col(f"`{key}`")).alias("lo"), F.max(F.col(f"`{key}`")).alias("hi")).first()
        if bounds is not None and bounds["lo"] is not None:
            reader = (
                reader.option("partitionColumn", key)
                .option("lowerBound", str(bounds["lo"]))
                .option("upperBound", str(int(bounds["hi"]) + 1))
                .option("numPartitions", str(num_partitions))
            )
    df = reader.load()
    lower = {c.lower(): c for c in df.columns}
    return df.select(
        *[F.col(f"`{lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def load_tables_jdbc(
    spark: SparkSession,
    url: str,
    options: dict[str, str] | None = None,
    table_names: dict[str, str] | None = None,
    num_partitions: int = 16,
    log_root: str | None = None,
):
    """Service tables read from the operational database, as ``ServiceTables``.

    ``table_names`` maps a service table to its name in the database (default:
    the same name). The activity log is not a database table: it is read from
    ``log_root`` (an export folder or the ingested log table's parent) when given.
    """
    from kinderlens.schemas import SERVICE_SCHEMAS
    from kinderlens.sources.tables import ServiceTables, table_path

    names = dict(table_names or {})
    frames = {
        name: read_jdbc_table(spark, url, name, options, names.get(name, name), num_partitions)
        for name in SERVICE_SCHEMAS
    }
    paths = {"activity_log": table_path(log_root, "activity_log")} if log_root else {}
    return ServiceTables(spark, None, frames, paths)
