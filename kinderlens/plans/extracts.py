"""Service extracts: the tables in the shape the reports consume.

Each function takes ``ServiceTables`` and returns a lazy DataFrame. Lookups
that resolve a foreign key with an inner join drop rows whose key matches
nothing (users without a known country, children of unknown parents,
employments of unknown teachers); that is part of each extract's meaning.
``countries`` is a fixed 20-row table and is always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinderlens.operators.joins import keep_matching, salted_join

EXTRACT_CENTER_COLUMNS = (
    "center_id", "created", "name", "kind", "type__name", "phone", "portal_center__code",
    "address__country__alpha2", "address__state", "address__city", "admin__user_id", "status",
)
CENTER_DETAIL_COLUMNS = (
    "created", "modified", "name", "kind", "type_id", "num_registration", "unique_key",
    "portal_center_id", "phone", "language", "homepage_domain", "main_admin_user_id", "hash",
    "status", "app_type",
)
USER_COLUMNS = (
    "user_id", "username", "type", "phone", "date_joined", "last_login",
    "subscription_updated_at", "alpha2", "subscription", "third_party_consent",
)
EMPLOYMENT_COLUMNS = (
    "id", "teacher_id", "center_id", "class_in_charge_id", "user_id", "date_approved",
    "is_approved", "date_left",
)
ENROLLMENT_COLUMNS = (
    "id", "child_id", "center_id", "belong_to_class_id", "date_approved", "is_approved", "date_left",
)
CHILD_COLUMNS = ("child_id", "date_birth", "gender", "user_id")


def country_codes(tables) -> DataFrame:
    """``country_id -> alpha2``; a fixed, tiny table shipped to every executor."""
    return F.broadcast(tables.countries.select(F.col("id").alias("country_id"), "alpha2"))


def addresses_with_country(tables) -> DataFrame:
    """Address rows with the alpha2 of their country (NULL for a NULL or unknown country)."""
    return tables.center_addresses.join(country_codes(tables), "country_id", "left")


def extract_centers(tables, broadcast_rows: int = 1_000_000, hot_rows: int = 1_000_000) -> DataFrame:
    """Each center flattened with type, portal code, address country and admins.

    A center with ``a`` address rows and ``b`` admin links gives
    ``max(a,1) * max(b,1)`` rows; missing sides are NULL.

    The admin links are the side that can be skewed (one center with a great
    many admins). They are joined to the (center, address) rows as the streamed
    side: against a broadcast when the number of those rows allows, otherwise
    with a salted join that spreads each center over many tasks. Centers
    without admins are added back by an anti join on the admins' center ids.
    """
    c = tables.centers.select(
        F.col("id").alias("center_id"), "created", "name", "kind",
        F.col("type_name").alias("type__name"), "phone",
        F.col("portal_code").alias("portal_center__code"), "status",
    )
    addr = addresses_with_country(tables).select(
        "center_id",
        F.col("alpha2").alias("address__country__alpha2"),
        F.col("state").alias("address__state"),
        F.col("city").alias("address__city"),
    )
    admins = tables.center_admins.where(F.col("center_id").isNotNull()).select(
        "center_id", F.col("user_id").alias("admin__user_id"),
    )
    located = c.join(addr, "center_id", "left")
    # a center has one row per address, or one without any
    if tables.row_count("centers") + tables.row_count("center_addresses") > broadcast_rows:
        with_admins = salted_join(admins, located, "center_id", ["admin__user_id"], hot_rows=hot_rows)
    else:
        with_admins = admins.join(F.broadcast(located), "center_id", "inner")
    administered = admins.select("center_id").distinct()
    without_admins = located.join(administered, "center_id", "left_anti").withColumn(
        "admin__user_id", F.lit(None).cast("bigint"))
    return with_admins.select(*EXTRACT_CENTER_COLUMNS).unionByName(without_admins.select(*EXTRACT_CENTER_COLUMNS))


def extract_users(tables) -> DataFrame:
    """Users with their own country code; users without a known country are left out."""
    return tables.accounts.join(country_codes(tables), "country_id", "inner").select(
        F.col("id").alias("user_id"), *USER_COLUMNS[1:]
    )


def extract_children(tables) -> DataFrame:
    """Children with their parent's user id; children of unknown parents are left out."""
    parents = tables.parents.select(F.col("id").alias("parent_id"), "user_id")
    return tables.children.join(parents, "parent_id", "inner").select(
        F.col("id").alias("child_id"), "date_birth", "gender", "user_id"
    )


def extract_employments(tables, ordered: bool = False) -> DataFrame:
    """Employments with the teacher's user id; employments of unknown teachers are left out.

    ``ordered=True`` sorts highest id first, for writing the extract as a
    file; reports never depend on that order.
    """
    teachers = tables.teachers.select(F.col("id").alias("teacher_id"), "user_id")
    df = tables.employments.join(teachers, "teacher_id", "inner").select(*EMPLOYMENT_COLUMNS)
    return df.orderBy(F.desc("id")) if ordered else df


def extract_enrollments(tables) -> DataFrame:
    return tables.enrollments.select(*ENROLLMENT_COLUMNS)


def extract_devices(tables) -> DataFrame:
    return tables.push_devices.select(
        "id", "user_id", "app_version", "os", "push_type", "last_login", "last_logout"
    )


def extract_admins(tables) -> DataFrame:
    return tables.center_admins.select("id", "user_id", "center_id")


def extract_center_details(tables, center_ids: DataFrame, bounded_rows: int | None = None,
                           broadcast_rows: int = 1_000_000) -> DataFrame:
    """Sixteen detail columns of the centers whose id is in ``center_ids`` (column ``center_id``).

    Repeated ids do not repeat rows (semi join); unknown ids give nothing; an
    empty id set gives an empty result.
    """
    centers = keep_matching(tables.centers, center_ids, "id", "center_id",
                            bounded_rows=bounded_rows, broadcast_rows=broadcast_rows)
    return centers.select(F.col("id").alias("center_id"), *CENTER_DETAIL_COLUMNS)


def logged_center_ids(log: DataFrame, day) -> DataFrame:
    """Distinct non-NULL centers in the log filed under ``day``."""
    return (
        log.where((F.col("log_date") == F.lit(day)) & F.col("center").isNotNull())
        .select(F.col("center").alias("center_id")).distinct()
    )
