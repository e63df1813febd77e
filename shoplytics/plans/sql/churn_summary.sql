-- Churned, new and repeat buyer groups.
WITH a AS (
  SELECT user_id, DATE '2026-01-01' - CAST(max(created_at) AT TIME ZONE 'UTC' AS DATE) AS d, count(*) AS k
  FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id
), r AS (
  SELECT user_id, round(sum(CASE WHEN status IN ('Returned', 'Cancelled') THEN 0 ELSE CAST(sale_price AS DECIMAL(18,6)) END), 2) AS rev
  FROM order_items WHERE user_id IS NOT NULL GROUP BY user_id
), p AS (
  SELECT a.d, a.k, coalesce(r.rev, 0) AS rev,
         CASE WHEN a.d > 90 THEN 'churned' WHEN a.k = 1 THEN 'new' ELSE 'repeat' END AS lifecycle_status
  FROM a LEFT JOIN r ON r.user_id = a.user_id
), g AS (
  SELECT lifecycle_status, count(*) AS n, sum(rev) AS s, CAST(sum(d) AS HUGEINT) AS sd, count(d) AS cd,
         CAST(sum(k) AS HUGEINT) AS sk
  FROM p GROUP BY 1
), t AS (SELECT sum(n) AS total FROM g)
SELECT lifecycle_status, CAST(n AS BIGINT) AS customer_count,
       CAST((2 * CAST(n AS HUGEINT) * 1000 + total) // (2 * total) AS DOUBLE) / 10 AS pct_of_base,
       CAST(round(s, 2) AS DOUBLE) AS revenue,
       sign(s) * CAST((2 * abs(CAST(s * 100 AS HUGEINT)) + n) // (2 * n) AS DOUBLE) / 100 AS avg_revenue,
       CASE WHEN cd = 0 THEN NULL ELSE sign(sd) * CAST((2 * abs(sd) + cd) // (2 * cd) AS DOUBLE) END AS avg_days_inactive,
       CAST((2 * sk * 10 + n) // (2 * n) AS DOUBLE) / 10 AS avg_orders
FROM g, t
