-- Users, buyers, conversion and net revenue per acquisition channel.
WITH m AS ({{customer_metrics}}),
t AS (SELECT u.traffic_source, count(*) AS n, count(m.user_id) AS b,
             sum(CAST(coalesce(m.net_revenue, 0.0) AS DECIMAL(18,2))) AS s
      FROM shop_users u LEFT JOIN m ON m.user_id = u.id
      WHERE u.id IS NOT NULL GROUP BY 1)
SELECT traffic_source, CAST(n AS BIGINT) AS user_count, CAST(b AS BIGINT) AS buyer_count,
       CAST((2 * CAST(b AS HUGEINT) * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS conversion_pct,
       CAST(round(s, 2) AS DOUBLE) AS net_revenue
FROM t
