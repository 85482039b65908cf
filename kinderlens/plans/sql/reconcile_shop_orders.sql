-- Orders whose totals differ from their items and refunds.
WITH sold AS (
  SELECT order_id, count(*) AS item_count, sum(coalesce(sum_price_sale, 0)) AS price, sum(coalesce(product_discount_price, 0)) AS discount
  FROM item GROUP BY order_id
), paid AS (
  SELECT i.order_id, sum(coalesce(r.refund_payment_price, 0)) AS refund
  FROM (SELECT DISTINCT order_id, item_id FROM item) i JOIN refund r USING (item_id) GROUP BY i.order_id
), gaps AS (
  SELECT coalesce(o.order_id, s.order_id) AS order_id, o.order_id IS NOT NULL AS has_order, coalesce(item_count, 0) AS item_count,
         CAST(coalesce(order_payment_price, 0) - coalesce(price, 0) AS DECIMAL(28,2)) AS price_gap,
         CAST(coalesce(order_discount_price, 0) - coalesce(discount, 0) AS DECIMAL(28,2)) AS discount_gap,
         CAST(coalesce(order_refund_payment_price, 0) - coalesce(refund, 0) AS DECIMAL(28,2)) AS refund_gap
  FROM order_table o FULL JOIN sold s ON s.order_id = o.order_id LEFT JOIN paid p ON p.order_id = s.order_id
)
SELECT * FROM gaps WHERE NOT has_order OR item_count = 0 OR price_gap <> 0 OR discount_gap <> 0 OR refund_gap <> 0
UNION ALL
SELECT NULL, FALSE, 0, 0, 0, CAST(-sum(coalesce(refund_payment_price, 0)) AS DECIMAL(28,2))
FROM refund WHERE item_id NOT IN (SELECT item_id FROM item) HAVING count(*) > 0
