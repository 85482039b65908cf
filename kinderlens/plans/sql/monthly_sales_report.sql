-- Accepted items per order month and product, with their refunds, amounts net of VAT.
WITH sold AS (
  SELECT (SELECT CAST(date_trunc('month', min(o.order_date)) AS DATE) FROM order_table o WHERE o.order_id = i.order_id) AS order_month, i.*
  FROM item i
  WHERE product_status IN ('상품 준비중', '배송 준비중', '배송중', '배송 완료', '부분 환불')
), sales AS (
  SELECT order_month, product_sku, count(DISTINCT order_id) AS order_count, count(*) AS item_count,
         sum(coalesce(product_quantity, 0)) AS quantity,
         sum(sign(coalesce(product_settle_price, 0)) * ((CAST(abs(coalesce(product_settle_price, 0)) * 100 AS BIGINT) * 2000 + 11) // 22)) AS revenue
  FROM sold GROUP BY ALL
), refunds AS (
  SELECT order_month, product_sku, count(*) AS refund_count,
         sum(sign(coalesce(refund_payment_price, 0)) * ((CAST(abs(coalesce(refund_payment_price, 0)) * 100 AS BIGINT) * 2000 + 11) // 22)) AS refund_amount
  FROM (SELECT DISTINCT order_month, product_sku, item_id FROM sold) JOIN refund USING (item_id) GROUP BY ALL
)
SELECT s.order_month, s.product_sku, order_count, item_count, CAST(quantity AS BIGINT) AS quantity,
       CAST(CAST(revenue AS DECIMAL(28,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(32,4)) AS revenue,
       coalesce(refund_count, 0) AS refund_count,
       CAST(CAST(coalesce(refund_amount, 0) AS DECIMAL(28,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(32,4)) AS refund_amount
FROM sales s LEFT JOIN refunds r ON r.order_month IS NOT DISTINCT FROM s.order_month AND r.product_sku IS NOT DISTINCT FROM s.product_sku
