"""Data-quality checks and the staging load of the service tables.

Dangling references are counted per reference after pre-aggregating the
referencing column by value, so the join against the target ids sees each
distinct value once: a value held by a third of all rows (the busiest center
in the log) costs one row in the join, not millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinderlens.config import DEFAULTS, ReportSettings
from kinderlens.functions.money import net_of_vat
from kinderlens.operators.joins import broadcast_if_small
from kinderlens.plans.shop import sold_items
from kinderlens.schemas import SERVICE_SCHEMAS, SHOP_SCHEMAS
from kinderlens.sinks.snapshots import current_version, finish_version, start_version
from kinderlens.sources.tables import check_stored_schema, table_path

# (referencing table, column, target table); the target column is always ``id``.
REFERENCES = (
    ("center_addresses", "country_id", "countries"),
    ("accounts", "country_id", "countries"),
    ("center_addresses", "center_id", "centers"),
    ("center_admins", "center_id", "centers"),
    ("employments", "center_id", "centers"),
    ("enrollments", "center_id", "centers"),
    ("activity_log", "center", "centers"),
    ("center_admins", "user_id", "accounts"),
    ("teachers", "user_id", "accounts"),
    ("parents", "user_id", "accounts"),
    ("push_devices", "user_id", "accounts"),
    ("employments", "teacher_id", "teachers"),
    ("children", "parent_id", "parents"),
    ("enrollments", "child_id", "children"),
)


def dangling_references(tables) -> DataFrame:
    """Per reference: rows whose value is NULL, and rows whose value matches no target id.

    Each referencing table is read once: every row becomes one (reference,
    target, value) entry per reference it holds, and all entries are counted in
    one aggregation that is partial before its shuffle, so the join with the
    target ids sees each distinct value once, however many rows share it.
    """
    by_source: dict[str, list[tuple[str, str]]] = {}
    for source, column, target in REFERENCES:
        by_source.setdefault(source, []).append((column, target))
    entries = None
    for source, refs in by_source.items():
        exploded = tables.table(source).select(F.explode(F.array(*[
            F.struct(F.lit(f"{source}.{column}").alias("reference"), F.lit(target).alias("target"),
                     F.col(column).cast("bigint").alias("v"))
            for column, target in refs
        ])).alias("e")).select("e.*")
        entries = exploded if entries is None else entries.unionByName(exploded)
    counted = entries.groupBy("reference", "target", "v").agg(F.count(F.lit(1)).alias("n"))
    targets = None
    for target in sorted({t for _, _, t in REFERENCES}):
        ids = tables.table(target).select(F.lit(target).alias("target"), F.col("id").alias("v")).distinct()
        targets = ids if targets is None else targets.unionByName(ids)
    matched = counted.join(targets.withColumn("hit", F.lit(True)), ["target", "v"], "left")
    names = [f"{source}.{column}" for source, column, _ in REFERENCES]
    seeds = tables.spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in names])).alias("reference"))
    counts = matched.groupBy("reference").agg(
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(F.col("v").isNotNull() & F.col("hit").isNull(), F.col("n")).otherwise(0)).alias("dangling_rows"),
    )
    return seeds.join(counts, "reference", "left").select(
        "reference",
        F.coalesce(F.col("null_rows"), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.col("dangling_rows"), F.lit(0)).cast("bigint").alias("dangling_rows"),
    )


QUARANTINE_SCHEMA = "reason string, row string, table_name string"


def _id_column(name: str) -> str | None:
    return "id" if "id" in SERVICE_SCHEMAS[name].fieldNames() else None


def repeated_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Ids held by more than one row; the count is partially aggregated before its shuffle."""
    return (
        df.where(F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("__rid")).agg(F.count(F.lit(1)).alias("__copies"))
        .where(F.col("__copies") > 1)
        .select("__rid", F.lit(True).alias("__repeated"))
    )


def stage_table(df: DataFrame, name: str, repeated_path: str | None = None,
                broadcast_rows: int = 1_000_000, key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split a table into (valid rows, rejected rows with a reason).

    A row is rejected when its table has an ``id`` column (or the column ``key``)
    and the id is NULL or occurs more than once (every copy is rejected); in ``center_addresses``
    when ``center_id`` is NULL. Repeated ids are found first and, with
    ``repeated_path``, written there; the table is then marked against that
    set, broadcast when its measured size allows, so the full table is never
    shuffled by id just to find a few repeats.
    """
    id_col = key or _id_column(name)
    if id_col is None:
        reason = F.when(F.col("center_id").isNull(), F.lit("null center_id"))
        marked = df.withColumn("__reason", reason)
    else:
        repeated = repeated_ids(df, id_col)
        if repeated_path is not None:
            repeated.write.mode("overwrite").parquet(repeated_path)
            repeated = df.sparkSession.read.parquet(repeated_path)
            repeated = broadcast_if_small(repeated, repeated.count(), broadcast_rows)
        marked = df.join(repeated, df[id_col] == repeated["__rid"], "left").drop("__rid").withColumn(
            "__reason",
            F.when(F.col(id_col).isNull(), F.lit(f"null {id_col}"))
            .when(F.col("__repeated"), F.lit(f"repeated {id_col}")),
        ).drop("__repeated")
    columns = df.columns
    valid = marked.where(F.col("__reason").isNull()).select(*columns)
    rejected = marked.where(F.col("__reason").isNotNull()).select(
        F.lit(name).alias("table_name"),
        F.col("__reason").alias("reason"),
        F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row"),
    )
    return valid, rejected


def load_service_tables(spark: SparkSession, root: str, staging_root: str) -> DataFrame:
    """Read every service table with its declared schema, stage the valid rows and quarantine
    the rejected ones; return per-table counts read back from what was written.

    A stored column of another type fails the load before anything is
    written. Tables and quarantine form one version under ``staging_root``, in force once all are complete.
    """
    staging_root = staging_root.rstrip("/")
    number, folder = start_version(spark, staging_root)
    for name, schema in SERVICE_SCHEMAS.items():
        check_stored_schema(spark, table_path(root, name), schema)
    quarantine = None
    for name, schema in SERVICE_SCHEMAS.items():
        df = spark.read.schema(schema).parquet(table_path(root, name))
        valid, rejected = stage_table(df, name, f"{folder}/repeated_ids/{name}")
        valid.write.parquet(f"{folder}/tables/{name}")
        quarantine = rejected if quarantine is None else quarantine.unionByName(rejected)
    quarantine.write.partitionBy("table_name").parquet(f"{folder}/quarantine")
    finish_version(spark, staging_root, number, folder)
    return staged_counts(spark, staging_root)


def staged_counts(spark: SparkSession, staging_root: str) -> DataFrame:
    folder = current_version(spark, staging_root.rstrip("/"))
    parts = []
    for name, schema in SERVICE_SCHEMAS.items():
        staged = spark.read.schema(schema).parquet(f"{folder}/tables/{name}")
        parts.append(staged.agg(F.count(F.lit(1)).alias("staged_count")).select(
            F.lit(name).alias("table_name"), "staged_count"))
    staged = parts[0]
    for p in parts[1:]:
        staged = staged.unionByName(p)
    rejected = (
        spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{folder}/quarantine")
        .groupBy("table_name").agg(F.count(F.lit(1)).alias("rejected_count"))
    )
    out = staged.join(F.broadcast(rejected), "table_name", "left").select(
        "table_name",
        (F.col("staged_count") + F.coalesce(F.col("rejected_count"), F.lit(0))).cast("bigint").alias("row_count"),
        F.coalesce(F.col("rejected_count"), F.lit(0)).cast("bigint").alias("rejected_count"),
        F.col("staged_count").cast("bigint"),
    )
    return out


# Amounts that include VAT, per shop export, and the staged column whose sum the load reports.
GROSS_AMOUNTS = {
    "item": ("price_sale", "sum_price_sale", "product_sale_price", "product_discount_price",
             "product_refund_payment_price", "product_settle_price"),
    "order_table": ("order_payment_price", "order_discount_price", "order_shipping_cost", "order_payment_amount",
                    "order_refund_payment_price", "order_settle_amount"),
    "refund": ("refund_shipping_cost", "refund_payment_price"),
    "workspace_info": (),
}
REPORTED_AMOUNT = {"item": "revenue", "order_table": "order_settle_amount", "refund": "refund_payment_price"}


def load_commerce_exports(spark: SparkSession, root: str, staging_root: str,
                          settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Stage the four shop exports with amounts net of VAT; return counts per export.

    Rows whose key (the first column) is NULL or repeated go to a quarantine table with the reason; items
    in other than the accepted statuses are left out. The settle price of items is staged as ``revenue``.
    A stored column of another type fails the load before anything is written. Tables and
    quarantine form one version under ``staging_root``, in force once all are complete.
    """
    staging_root = staging_root.rstrip("/")
    number, folder = start_version(spark, staging_root)
    for name, schema in SHOP_SCHEMAS.items():
        check_stored_schema(spark, table_path(root, name), schema)
    quarantine = read = staged = None
    for name, schema in SHOP_SCHEMAS.items():
        export = spark.read.schema(schema).parquet(table_path(root, name))
        valid, rejected = stage_table(export, name, f"{folder}/repeated_ids/{name}", key=schema.fieldNames()[0])
        kept = sold_items(valid, settings) if name == "item" else valid
        clean = kept.withColumns({c: net_of_vat(c, settings.vat_divisor) for c in GROSS_AMOUNTS[name]})
        clean = clean.withColumnRenamed("product_settle_price", "revenue")
        clean.write.parquet(f"{folder}/tables/{name}")
        amount = F.lit(None)
        if name in REPORTED_AMOUNT:
            amount = F.coalesce(F.sum(REPORTED_AMOUNT[name]), F.lit(0))
        written = spark.read.schema(clean.schema).parquet(f"{folder}/tables/{name}").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("staged_count"), amount.cast("decimal(32,4)").alias("net_amount"))
        rows = export.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        quarantine = rejected if quarantine is None else quarantine.unionByName(rejected)
        staged = written if staged is None else staged.unionByName(written)
        read = rows if read is None else read.unionByName(rows)
    quarantine.write.partitionBy("table_name").parquet(f"{folder}/quarantine")
    finish_version(spark, staging_root, number, folder)
    bad = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{folder}/quarantine").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rejected"))
    rejected_count = F.coalesce("rejected", F.lit(0)).cast("bigint")
    return read.join(staged, "table_name").join(bad, "table_name", "left").select(
        "table_name", "row_count", rejected_count.alias("rejected_count"),
        (F.col("row_count") - rejected_count - F.col("staged_count")).alias("filtered_count"), "staged_count", "net_amount")
