-- Churned buyers by the month of their last order.
WITH l AS (
  SELECT user_id, max(created_at) AS last_at FROM shop_orders
  WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY user_id
)
SELECT CAST(date_trunc('month', CAST(last_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS lost_customers
FROM l
WHERE DATE '2026-01-01' - CAST(last_at AT TIME ZONE 'UTC' AS DATE) > 90
GROUP BY 1
