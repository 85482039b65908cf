-- New workspaces per month and device system, and how far they came.
WITH sold AS (
  SELECT ws_id, item_id IN (SELECT item_id FROM refund WHERE item_id IS NOT NULL) AS refunded FROM item
  WHERE product_status IN ('상품 준비중', '배송 준비중', '배송중', '배송 완료', '부분 환불') AND ws_id IS NOT NULL
)
SELECT CAST(date_trunc('month', created_time) AS DATE) AS created_month, device_os, count(*) AS workspace_count,
       count(step_status) AS started_count, count(*) FILTER (is_in_cart = 'Y') AS in_cart_count,
       count(*) FILTER (workspace_id IN (SELECT ws_id FROM sold)) AS ordered_count,
       count(*) FILTER (workspace_id IN (SELECT ws_id FROM sold WHERE refunded)) AS refunded_count
FROM workspace_info GROUP BY ALL
