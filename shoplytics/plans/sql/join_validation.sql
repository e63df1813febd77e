-- Control totals over the item base.
WITH b AS ({{item_base}}),
t AS (
  SELECT count(*) AS total_items, count(DISTINCT order_id) AS distinct_orders, count(DISTINCT user_id) AS distinct_users,
         sum(CAST(sale_price AS DECIMAL(18,2))) AS g, sum(CAST(net_revenue AS DECIMAL(18,2))) AS n,
         count(*) FILTER (WHERE country IS NULL) AS items_without_country,
         count(*) FILTER (WHERE is_late) AS late_shipments,
         CAST(sum(days_to_ship) AS HUGEINT) AS sd, count(days_to_ship) AS cd,
         CAST(sum(days_to_deliver) AS HUGEINT) AS sv, count(days_to_deliver) AS cv
  FROM b
)
SELECT CAST(total_items AS BIGINT) AS total_items, CAST(distinct_orders AS BIGINT) AS distinct_orders,
       CAST(distinct_users AS BIGINT) AS distinct_users,
       CAST(round(g, 2) AS DOUBLE) AS gross_revenue_total, CAST(round(n, 2) AS DOUBLE) AS net_revenue_total,
       CAST(round(g - n, 2) AS DOUBLE) AS lost_to_returns,
       CAST(items_without_country AS BIGINT) AS items_without_country, CAST(late_shipments AS BIGINT) AS late_shipments,
       CASE WHEN cd = 0 THEN NULL ELSE sign(sd) * CAST((2 * abs(sd) * 10 + cd) // (2 * cd) AS DOUBLE) / 10 END AS avg_days_to_ship,
       CASE WHEN cv = 0 THEN NULL ELSE sign(sv) * CAST((2 * abs(sv) * 10 + cv) // (2 * cv) AS DOUBLE) / 10 END AS avg_days_to_deliver
FROM t
