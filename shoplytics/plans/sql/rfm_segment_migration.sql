-- Recency segment moves between 2025-07-01 and 2026-01-01.
WITH l AS (
  SELECT user_id,
         max(CASE WHEN CAST(created_at AT TIME ZONE 'UTC' AS DATE) < DATE '2025-07-01' THEN created_at END) AS l1,
         max(CASE WHEN CAST(created_at AT TIME ZONE 'UTC' AS DATE) < DATE '2026-01-01' THEN created_at END) AS l2
  FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id
), d AS (
  SELECT DATE '2025-07-01' - CAST(l1 AT TIME ZONE 'UTC' AS DATE) AS d1,
         DATE '2026-01-01' - CAST(l2 AT TIME ZONE 'UTC' AS DATE) AS d2 FROM l
)
SELECT CASE WHEN d1 IS NULL THEN 'no_purchase' WHEN d1 <= 30 THEN 'active' WHEN d1 <= 90 THEN 'at_risk' ELSE 'churned' END AS segment_before,
       CASE WHEN d2 IS NULL THEN 'no_purchase' WHEN d2 <= 30 THEN 'active' WHEN d2 <= 90 THEN 'at_risk' ELSE 'churned' END AS segment_after,
       CAST(count(*) AS BIGINT) AS customer_count
FROM d GROUP BY 1, 2
