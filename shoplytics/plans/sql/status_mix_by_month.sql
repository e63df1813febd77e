-- Orders per status and share within each order month.
WITH o AS (SELECT DISTINCT order_id, status, CAST(date_trunc('month', CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month
           FROM shop_orders WHERE created_at IS NOT NULL),
g AS (SELECT month, status, count(DISTINCT order_id) AS n FROM o GROUP BY 1, 2),
t AS (SELECT month, sum(n) AS total FROM g GROUP BY 1)
SELECT g.month, g.status, CAST(g.n AS BIGINT) AS order_count,
       CAST((2 * CAST(g.n AS HUGEINT) * 10000 + t.total) // (2 * t.total) AS DOUBLE) / 100 AS pct_of_month
FROM g JOIN t USING (month)
