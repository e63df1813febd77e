-- Users, buyers and net revenue per signup year.
WITH c AS ({{customer_360}}),
t AS (SELECT signup_year, count(*) AS n, count(*) FILTER (WHERE order_count > 0) AS b,
             sum(CAST(net_revenue AS DECIMAL(18,2))) AS s FROM c GROUP BY 1)
SELECT signup_year, CAST(n AS BIGINT) AS user_count, CAST(b AS BIGINT) AS buyer_count,
       CAST(round(s, 2) AS DOUBLE) AS net_revenue,
       sign(s) * CAST((2 * abs(CAST(s * 100 AS HUGEINT)) + n) // (2 * n) AS DOUBLE) / 100 AS avg_net_revenue
FROM t
