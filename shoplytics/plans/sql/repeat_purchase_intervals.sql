-- Day gaps between successive orders per buyer with two or more orders.
WITH o AS (
  SELECT DISTINCT user_id, order_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d
  FROM shop_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), g AS (
  SELECT user_id, d, d - lag(d) OVER (PARTITION BY user_id ORDER BY d, order_id) AS gap FROM o
), u AS (
  SELECT user_id, count(*) AS k, min(gap) AS mn, max(gap) AS mx, max(d) - min(d) AS span FROM g GROUP BY user_id
)
SELECT user_id, CAST(k AS BIGINT) AS order_count, CAST(mn AS BIGINT) AS min_gap_days, CAST(mx AS BIGINT) AS max_gap_days,
       CAST((2 * CAST(span AS HUGEINT) * 100 + (k - 1)) // (2 * (k - 1)) AS DOUBLE) / 100 AS avg_gap_days
FROM u WHERE k >= 2
