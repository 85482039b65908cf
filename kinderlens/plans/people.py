"""People behind accounts, and accounts that nobody uses any more."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinderlens.sinks.snapshots import finish_version, start_version

# Personal records in the order in which they hang together: table, its reference, and what it refers to.
PERSONAL_RECORDS = (
    ("center_admins", "user_id", "accounts"), ("teachers", "user_id", "accounts"), ("parents", "user_id", "accounts"),
    ("push_devices", "user_id", "accounts"), ("employments", "teacher_id", "teachers"),
    ("children", "parent_id", "parents"), ("enrollments", "child_id", "children"),
)


def phone_digits(phone: Column) -> Column:
    """A phone number's digits without one leading country code 82 and leading zeros; NULL if none are left."""
    digits = F.regexp_replace(F.regexp_replace(phone, "[^0-9]", ""), "^82", "")
    digits = F.regexp_replace(digits, "^0+", "")
    return F.when(digits != "", digits)


def distinct_people(tables) -> DataFrame:
    """Accounts with the person they belong to: those that share a phone number are one person, named after
    the lowest account id; accounts without a number stand alone."""
    numbered = tables.accounts.select(F.col("id").alias("user_id"), phone_digits(F.col("phone")).alias("number"))
    people = numbered.where(F.col("number").isNotNull()).groupBy("number").agg(
        F.min("user_id").alias("person_id"), F.count(F.lit(1)).alias("account_count"))
    alone = numbered.where(F.col("number").isNull()).select("user_id", F.col("user_id").alias("person_id"), F.lit(1).cast("bigint").alias("account_count"))
    return numbered.join(people, "number").select("user_id", "person_id", "account_count").unionByName(alone)


def archive_dormant_accounts(tables, as_of: dt.date, idle_months: int, out_root: str) -> DataFrame:
    """Split the accounts and all personal records into ``live`` and ``archive`` tables under a new version of
    ``out_root``; return the row counts per table.

    An account is dormant when it was last used, or else created, before ``as_of`` minus ``idle_months``.
    A record goes with the record that it refers to. Each table is written once, in two partitions, and
    the next one reads the archived ids from there. The version counts once all tables are complete.
    """
    number, folder = start_version(tables.spark, out_root)
    before = F.add_months(F.lit(as_of), -idle_months).cast("timestamp_ntz")
    dormant = F.coalesce(F.coalesce("last_login", "date_joined") < before, F.lit(False))
    marked = {"accounts": tables.accounts.withColumn("part", F.when(dormant, "archive").otherwise("live"))}
    counts = None
    for name, reference, target in (("accounts", None, None), *PERSONAL_RECORDS):
        if reference is not None:
            gone = marked[target].where(F.col("part") == "archive").select(F.col("id").alias("gone_id")).distinct()
            rows = tables.table(name)
            marked[name] = rows.join(gone, rows[reference] == gone["gone_id"], "left").withColumn(
                "part", F.when(F.col("gone_id").isNotNull(), "archive").otherwise("live")).drop("gone_id")
        schema = marked[name].schema
        marked[name].write.partitionBy("part").parquet(f"{folder}/{name}")
        marked[name] = tables.spark.read.schema(schema).parquet(f"{folder}/{name}")
        archived = F.count_if(F.col("part") == "archive")
        part = marked[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), archived.alias("archived_count"),
                                (F.count(F.lit(1)) - archived).alias("kept_count"))
        counts = part if counts is None else counts.unionByName(part)
    finish_version(tables.spark, out_root, number, folder)
    return counts
