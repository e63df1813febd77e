-- Per item month: revenue, orders, active and new buyers (rows: items with an order id, left-joined to orders).
WITH r AS (
  SELECT CAST(date_trunc('month', CAST(i.created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
         CAST(i.sale_price AS DECIMAL(18,6)) AS p, i.status AS istatus,
         o.order_id AS oid, o.user_id AS uid, o.created_at AS ocreated
  FROM order_items i LEFT JOIN shop_orders o ON o.order_id = i.order_id
  WHERE i.order_id IS NOT NULL
), f AS (
  SELECT uid, CAST(date_trunc('month', CAST(min(ocreated) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS first_month
  FROM r WHERE uid IS NOT NULL GROUP BY uid
)
SELECT r.month,
       round(sum(p), 2) AS g,
       CAST(round(sum(p), 2) AS DOUBLE) AS gross_revenue,
       CAST(round(sum(CASE WHEN istatus IN ('Returned', 'Cancelled') THEN 0 ELSE p END), 2) AS DOUBLE) AS net_revenue,
       CAST(round(sum(CASE WHEN istatus IN ('Returned', 'Cancelled') THEN p ELSE 0 END), 2) AS DOUBLE) AS lost_revenue,
       CAST(count(DISTINCT oid) AS BIGINT) AS order_count,
       CAST(count(DISTINCT r.uid) AS BIGINT) AS active_customers,
       CAST(count(DISTINCT CASE WHEN CAST(date_trunc('month', CAST(ocreated AT TIME ZONE 'UTC' AS DATE)) AS DATE) = f.first_month THEN r.uid END) AS BIGINT) AS new_customers
FROM r LEFT JOIN f ON f.uid = r.uid
GROUP BY r.month
