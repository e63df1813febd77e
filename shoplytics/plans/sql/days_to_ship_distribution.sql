-- Orders per shipping delay.
WITH r AS (
  SELECT CAST(shipped_at AT TIME ZONE 'UTC' AS DATE) - CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d
  FROM shop_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND shipped_at IS NOT NULL
), g AS (SELECT d, count(*) AS n FROM r GROUP BY d), t AS (SELECT sum(n) AS total FROM g)
SELECT CAST(d AS BIGINT) AS days_to_ship, CAST(n AS BIGINT) AS order_count,
       CAST((2 * CAST(n AS HUGEINT) * 10000 + total) // (2 * total) AS DOUBLE) / 100 AS pct_of_orders,
       d > 3 AS is_late
FROM g, t
