-- Monthly net revenue of first orders versus later orders.
WITH o AS (SELECT order_id, user_id, created_at FROM shop_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT user_id, arg_min(order_id, (created_at, order_id)) AS first_order FROM o GROUP BY user_id)
SELECT CAST(date_trunc('month', CAST(i.created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       CASE WHEN o.order_id = f.first_order THEN 'first_order' ELSE 'returning' END AS buyer_type,
       CAST(count(*) AS BIGINT) AS item_count,
       CAST(round(sum(CASE WHEN i.status IN ('Returned', 'Cancelled') THEN 0 ELSE CAST(i.sale_price AS DECIMAL(18,6)) END), 2) AS DOUBLE) AS net_revenue
FROM order_items i JOIN o ON o.order_id = i.order_id JOIN f ON f.user_id = o.user_id
GROUP BY 1, 2
