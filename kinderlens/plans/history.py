"""How memberships and sign-ups develop: open memberships per month, and new users seen again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinderlens.config import DEFAULTS, ReportSettings
from kinderlens.operators.joins import keep_matching
from kinderlens.plans.activity import known_center_buckets

COUNTS = ("joined_count", "left_count", "open_count", "person_count")


def memberships(tables, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Approved employments and enrollments of known people at known centers, unless they were left
    before they were approved: ``role, person, kind, joined, left`` (months counted from year 0)."""
    month = lambda c: F.year(c) * 12 + F.month(c) - 1
    found = None
    for role, links, people, person in (("teacher", "employments", "teachers", "teacher_id"),
                                        ("child", "enrollments", "children", "child_id")):
        known = keep_matching(tables.table(links), tables.table(people), person, "id").where(
            "date_approved is not null and (date_left is null or date_left >= date_approved)")
        part = known.select(F.lit(role).alias("role"), F.col(person).alias("person"), F.col("center_id").alias("center"),
                            month("date_approved").alias("joined"), month("date_left").alias("left"))
        found = part if found is None else found.unionByName(part)
    return found.join(known_center_buckets(tables, settings), "center").where("bucket is not null").select(
        "role", "person", F.col("bucket").alias("kind"), "joined", "left")


def monthly_membership_history(tables, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Teachers and children per month, role and center kind: joined, left, open at the month's end, and
    distinct people among the open ones.

    Every membership becomes a few changes in the months it starts and ends; running sums over the
    monthly changes give the open ones. A person's overlapping memberships are cut to the months that no
    earlier one covers, so people are counted once without a row per person and month.
    """
    group = ["role", "kind"]
    earlier = Window.partitionBy(*group, "person").orderBy("joined", "left").rowsBetween(Window.unboundedPreceding, -1)
    never = F.lit(1_000_000)
    until = F.coalesce("left", never)
    cut = memberships(tables, settings).withColumn("begin", F.greatest("joined", F.max(until).over(earlier)))
    adds = F.when(until > F.col("begin"), 1).otherwise(0)
    change = lambda month, joined, left, people: F.struct(
        F.col(month).alias("month"), F.lit(joined).alias("joined"), F.lit(left).alias("left"), people.alias("people"))
    changes = cut.select(*group, F.explode(F.array(
        change("joined", 1, 0, F.lit(0)), change("left", 0, 1, -adds), change("begin", 0, 0, adds))).alias("c"))
    monthly = changes.select(*group, "c.*").where(F.col("month") < never).groupBy("month", *group).agg(
        *[F.sum(c).alias(c) for c in ("joined", "left", "people")])
    every = monthly.agg(F.collect_set(F.struct(*group)).alias("groups"), F.min("month").alias("lo"), F.max("month").alias("hi"))
    frame = every.select(F.explode("groups").alias("g"), "lo", "hi").select(
        "g.*", F.explode(F.sequence("lo", "hi")).alias("month"))
    so_far = Window.partitionBy(*group).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    filled = frame.join(monthly, ["month", *group], "left").fillna(0, ["joined", "left", "people"])
    counted = filled.select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"), *group,
        F.col("joined").alias("joined_count"), F.col("left").alias("left_count"),
        F.sum(F.col("joined") - F.col("left")).over(so_far).alias("open_count"),
        F.sum("people").over(so_far).alias("person_count"))
    return counted.where(F.greatest(*COUNTS) > 0)


def signup_retention(tables) -> DataFrame:
    """For each sign-up day and account type: the new users, and how many of them the activity log shows
    on each day since, days without any included. Users of unknown countries are left out."""
    log = tables.activity_log
    first, last = log.agg(F.min("log_date"), F.max("log_date")).first()
    joined = tables.accounts.where(F.col("type").isNotNull()).select(
        F.col("id").alias("user_id"), "type", "country_id", F.to_date("date_joined").alias("joined_date"))
    new = keep_matching(joined.where(F.col("joined_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))),
                        tables.countries, "country_id", "id").drop("country_id")
    cohort = ["joined_date", "type"]
    sizes = new.groupBy(cohort).agg(F.count(F.lit(1)).alias("cohort_size")).withColumn(
        "day_number", F.explode(F.sequence(F.lit(0), F.datediff(F.lit(last).cast("date"), "joined_date"))))
    days = log.where(F.col("user_id").isNotNull()).select("user_id", "log_date").distinct()
    seen = days.join(new, "user_id").where("log_date >= joined_date").groupBy(
        *cohort, F.datediff("log_date", "joined_date").alias("day_number")).agg(F.count(F.lit(1)).alias("seen_count"))
    return sizes.join(seen, [*cohort, "day_number"], "left").select(
        *cohort, "day_number", "cohort_size", F.coalesce("seen_count", F.lit(0)).cast("bigint").alias("seen_count"))


def child_moves(tables, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Children who left a center, per month and kind of center, by the kind they moved on to or ``gone``.

    A child has left once all its approved memberships there have ended. Its next center is the one approved
    first among those it is still in or left later.
    """
    known = keep_matching(tables.enrollments, tables.children, "child_id", "id").where(
        "date_approved is not null and (date_left is null or date_left >= date_approved)")
    stays = known.withColumnRenamed("center_id", "center").join(known_center_buckets(tables, settings), "center").select(
        "child_id", "center", "bucket", "date_approved", "date_left", "id")
    pair = ["child_id", "center"]
    ended = stays.groupBy(pair).agg(F.max("date_left").alias("left_time"), F.first("bucket").alias("from_kind"), F.count_if(
        F.col("date_left").isNull()).alias("open")).where("open = 0").drop("open")
    others = stays.select("child_id", F.col("center").alias("other"), "date_left", F.struct("date_approved", "id", "bucket").alias("next"))
    moved = ended.select(*pair, "left_time").join(others, "child_id").where(
        "other <> center and (date_left is null or date_left > left_time)").groupBy(pair).agg(F.min("next").alias("next"))
    return ended.join(moved, pair, "left").groupBy(
        F.trunc("left_time", "MM").alias("left_month"), "from_kind",
        F.when(F.col("next").isNull(), "gone").otherwise(F.col("next.bucket")).alias("to_kind")).agg(F.count(F.lit(1)).alias("leaver_count"))
