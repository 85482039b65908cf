"""Reports over the print shop's exports: sales by month and product, and the way from workspace to order.

Only items in an accepted status count as sold. Money is net of VAT, rounded
per row before it is summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinderlens.config import DEFAULTS, ReportSettings
from kinderlens.functions.dates import month_start
from kinderlens.functions.money import net_of_vat

SALES_MEASURES = ("order_count", "item_count", "quantity", "revenue", "refund_count", "refund_amount")


def _net(column: str, settings: ReportSettings):
    return F.coalesce(net_of_vat(column, settings.vat_divisor), F.lit(0))


def sold_items(items: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Items whose status is exactly one of the accepted ones."""
    return items.where(F.col("product_status").isin(*settings.item_statuses))


def monthly_sales_report(items: DataFrame, orders: DataFrame, refunds: DataFrame,
                         settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Orders, items, revenue and refunds per order month and product.

    Items of unknown orders have a NULL month. Refunds are summed per item first, and each item's sum is
    added once per (month, product), so several refunds of an item do not repeat its revenue and a
    repeated item row does not repeat its refunds.
    """
    months = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        month_start(F.min("order_date")).alias("order_month"))
    sold = sold_items(items, settings).select(
        "order_id", "item_id", "product_sku", F.coalesce("product_quantity", F.lit(0)).alias("quantity"),
        _net("product_settle_price", settings).alias("revenue")).join(months, "order_id", "left")
    group = ["order_month", "product_sku"]
    sales = sold.groupBy(group).agg(
        F.count_distinct("order_id").alias("order_count"), F.count(F.lit(1)).alias("item_count"),
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"),
        F.lit(0).alias("refund_count"), F.lit(0).alias("refund_amount"))
    per_item = refunds.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("refund_count"), F.sum(_net("refund_payment_price", settings)).alias("refund_amount"))
    refunded = sold.select(*group, "item_id").distinct().join(per_item, "item_id").select(
        *group, *[F.lit(0).alias(m) for m in SALES_MEASURES[:4]], "refund_count", "refund_amount")
    types = {m: "decimal(32,4)" if m in ("revenue", "refund_amount") else "bigint" for m in SALES_MEASURES}
    return sales.unionByName(refunded).groupBy(group).agg(*[F.sum(m).cast(t).alias(m) for m, t in types.items()])


def workspace_order_funnel(workspaces: DataFrame, items: DataFrame, refunds: DataFrame,
                           settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Per creation month and device system: workspaces, and how many were started, put in the cart,
    ordered and refunded. Items are reduced to one row per workspace before they are joined."""
    refunded = refunds.select("item_id").where(F.col("item_id").isNotNull()).distinct().withColumn("refunded", F.lit(True))
    ordered = sold_items(items, settings).where(F.col("ws_id").isNotNull()).join(refunded, "item_id", "left").groupBy(
        F.col("ws_id").alias("workspace_id")).agg(F.count("refunded").alias("refunded_items"))
    return workspaces.join(ordered, "workspace_id", "left").groupBy(
        month_start(F.col("created_time")).alias("created_month"), "device_os").agg(
        F.count(F.lit(1)).alias("workspace_count"),
        F.count("step_status").alias("started_count"),
        F.count_if(F.col("is_in_cart") == "Y").alias("in_cart_count"),
        F.count("refunded_items").alias("ordered_count"),
        F.count_if(F.col("refunded_items") > 0).alias("refunded_count"))


def reconcile_shop_orders(orders: DataFrame, items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Orders whose booked totals differ from their items and refunds, that have no items or that are unknown.

    Every row adds its amount to its order, or takes it off, so one sum per order finds the gaps. Refunds
    of unknown items gather under a NULL order.
    """
    amount = lambda column: F.coalesce(column, F.lit(0)).cast("decimal(28,2)")
    nothing = F.lit(0).cast("decimal(28,2)")
    booked = orders.select("order_id", F.lit(True).alias("has_order"), F.lit(0).alias("items"), amount("order_payment_price").alias("price"),
                           amount("order_discount_price").alias("discount"), amount("order_refund_payment_price").alias("refund"))
    sold = items.select("order_id", F.lit(False), F.lit(1), -amount("sum_price_sale"), -amount("product_discount_price"), nothing)
    per_item = refunds.groupBy(F.col("item_id").alias("refunded")).agg(F.sum(amount("refund_payment_price")).alias("paid"))
    holder = items.select("order_id", "item_id").distinct()
    paid = per_item.join(holder, F.col("refunded") == F.col("item_id"), "left").select(
        "order_id", F.lit(False), F.lit(0), nothing, nothing, -F.col("paid"))
    gaps = {"price_gap": "price", "discount_gap": "discount", "refund_gap": "refund"}
    return booked.union(sold).union(paid).groupBy("order_id").agg(
        F.bool_or("has_order").alias("has_order"), F.sum("items").cast("bigint").alias("item_count"),
        *[F.sum(of).cast("decimal(28,2)").alias(gap) for gap, of in gaps.items()],
    ).where("not has_order or item_count = 0 or price_gap <> 0 or discount_gap <> 0 or refund_gap <> 0")


def photo_book_reach(affiliation: DataFrame, items: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Users, buyers, orders and net revenue of photo books per center; buyers without a center share a NULL one.

    Items are summed up per user and order before they meet the users' centers.
    """
    bought = sold_items(items, settings).where(F.col("user_id").isNotNull()).groupBy("user_id", "order_id").agg(
        F.sum(_net("product_settle_price", settings)).alias("revenue"))
    users = affiliation.select("user_id", "center_id")
    sales = bought.join(users, "user_id", "left").groupBy("center_id").agg(
        F.count_distinct("user_id").alias("buyer_count"), F.count_distinct("order_id").alias("order_count"), F.sum("revenue").alias("revenue"))
    sales = sales.withColumn("user_count", F.when(F.col("center_id").isNull(), F.col("buyer_count")).otherwise(0))
    sizes = users.groupBy("center_id").agg(F.count(F.lit(1)).alias("user_count")).select(
        "center_id", "user_count", *[F.lit(0).alias(c) for c in ("buyer_count", "order_count", "revenue")])
    return sizes.unionByName(sales).groupBy("center_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("user_count", "buyer_count", "order_count")], F.sum("revenue").cast("decimal(32,4)").alias("revenue"))
