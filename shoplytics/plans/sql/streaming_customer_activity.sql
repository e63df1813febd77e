-- Per-buyer order rows, distinct and completed orders, first and last times.
SELECT user_id, CAST(count(*) AS BIGINT) AS order_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders,
       min(created_at) AS first_order_at, max(created_at) AS last_order_at,
       CAST(count(DISTINCT CASE WHEN status = 'Complete' THEN order_id END) AS BIGINT) AS completed_orders
FROM shop_orders WHERE user_id IS NOT NULL
GROUP BY user_id
