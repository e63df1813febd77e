-- Lifetime metrics per buyer (order user), items joined on order id.
WITH r AS (
  SELECT o.user_id, o.order_id, o.status AS ostatus, o.created_at,
         CAST(i.sale_price AS DECIMAL(18,6)) AS p, i.status AS istatus
  FROM shop_orders o LEFT JOIN order_items i ON i.order_id = o.order_id
  WHERE o.user_id IS NOT NULL
), u AS (
  SELECT user_id, count(DISTINCT order_id) AS order_count,
         count(DISTINCT CASE WHEN ostatus = 'Complete' THEN order_id END) AS completed_orders,
         min(created_at) AS first_order_at, max(created_at) AS last_order_at,
         sum(p) AS g,
         sum(CASE WHEN istatus IN ('Returned', 'Cancelled') THEN 0 ELSE p END) AS n,
         sum(CASE WHEN istatus IN ('Returned', 'Cancelled') THEN p ELSE 0 END) AS l,
         count(p) AS c
  FROM r GROUP BY user_id
)
SELECT user_id, CAST(order_count AS BIGINT) AS order_count, CAST(completed_orders AS BIGINT) AS completed_orders,
       first_order_at, last_order_at,
       CAST(DATE '2026-01-01' - CAST(last_order_at AT TIME ZONE 'UTC' AS DATE) AS BIGINT) AS days_inactive,
       CAST(round(g, 2) AS DOUBLE) AS gross_revenue, CAST(round(n, 2) AS DOUBLE) AS net_revenue,
       CAST(round(l, 2) AS DOUBLE) AS lost_revenue,
       CASE WHEN c = 0 THEN NULL ELSE sign(g) * CAST((2 * abs(CAST(g * 1000000 AS HUGEINT)) + c * 10000) // (2 * c * 10000) AS DOUBLE) / 100 END AS avg_item_price
FROM u
