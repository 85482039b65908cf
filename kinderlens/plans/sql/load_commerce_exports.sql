-- Rows of each shop export: read, rejected for their key, filtered by status and staged, with the staged amount net of VAT.
WITH r AS (
  SELECT 'item' AS table_name, item_id AS k, product_settle_price AS amount,
         coalesce(product_status IN ('상품 준비중', '배송 준비중', '배송중', '배송 완료', '부분 환불'), false) AS accepted FROM item
  UNION ALL SELECT 'order_table', order_id, order_settle_amount, true FROM order_table
  UNION ALL SELECT 'refund', refund_id, refund_payment_price, true FROM refund
  UNION ALL SELECT 'workspace_info', workspace_id, NULL, true FROM workspace_info
), marked AS (SELECT *, k IS NULL OR count(*) OVER (PARTITION BY table_name, k) > 1 AS rejected FROM r)
SELECT table_name, count(*) AS row_count, count(*) FILTER (rejected) AS rejected_count,
       count(*) FILTER (NOT rejected AND NOT accepted) AS filtered_count,
       count(*) FILTER (NOT rejected AND accepted) AS staged_count,
       CASE WHEN table_name <> 'workspace_info' THEN CAST(CAST(coalesce(sum(
         sign(coalesce(amount, 0)) * ((CAST(abs(coalesce(amount, 0)) * 100 AS BIGINT) * 2000 + 11) // 22)) FILTER (NOT rejected AND accepted), 0)
         AS DECIMAL(28,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(32,4)) END AS net_amount
FROM marked GROUP BY table_name
