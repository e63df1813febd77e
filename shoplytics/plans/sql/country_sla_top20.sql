-- Shipping performance of the 20 countries with most shipped orders.
WITH r AS ({{shipped_order_rows}}),
t AS (
  SELECT country, count(DISTINCT order_id) AS order_count,
         CAST(sum(d_ship) AS HUGEINT) AS sd, count(d_ship) AS cd,
         CAST(sum(d_deliver) AS HUGEINT) AS sv, count(d_deliver) AS cv,
         count(*) FILTER (WHERE d_ship > 3) AS late, count(*) AS n,
         sum(p2) AS g2, count(p2) AS c2,
         sum(CASE WHEN istatus = 'Returned' THEN 0 ELSE p2 END) AS net
  FROM r GROUP BY country
)
SELECT country, CAST(order_count AS BIGINT) AS order_count,
       CASE WHEN cd = 0 THEN NULL ELSE sign(sd) * CAST((2 * abs(sd) * 10 + cd) // (2 * cd) AS DOUBLE) / 10 END AS avg_days_to_ship,
       CASE WHEN cv = 0 THEN NULL ELSE sign(sv) * CAST((2 * abs(sv) * 10 + cv) // (2 * cv) AS DOUBLE) / 10 END AS avg_days_to_deliver,
       CAST(late AS BIGINT) AS late_shipments,
       CAST((2 * CAST(late AS HUGEINT) * 1000 + n) // (2 * n) AS DOUBLE) / 10 AS late_pct,
       CASE WHEN c2 = 0 THEN NULL ELSE sign(g2) * CAST((2 * abs(CAST(g2 * 1000000 AS HUGEINT)) + c2 * 10000) // (2 * c2 * 10000) AS DOUBLE) / 100 END AS avg_item_price,
       CAST(round(net, 2) AS DOUBLE) AS net_revenue
FROM t
ORDER BY order_count DESC, country ASC
LIMIT 20
