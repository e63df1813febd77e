-- Monthly share of late shipped orders.
WITH r AS (
  SELECT CAST(date_trunc('month', CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
         CAST(shipped_at AT TIME ZONE 'UTC' AS DATE) - CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d
  FROM shop_orders WHERE user_id IS NOT NULL AND shipped_at IS NOT NULL AND created_at IS NOT NULL
), t AS (SELECT month, count(*) AS n, count(*) FILTER (WHERE d > 3) AS late, CAST(sum(d) AS HUGEINT) AS s FROM r GROUP BY 1)
SELECT month, CAST(n AS BIGINT) AS shipped_orders, CAST(late AS BIGINT) AS late_orders,
       CAST((2 * CAST(late AS HUGEINT) * 1000 + n) // (2 * n) AS DOUBLE) / 10 AS late_pct,
       sign(s) * CAST((2 * abs(s) * 10 + n) // (2 * n) AS DOUBLE) / 10 AS avg_days_to_ship
FROM t
