-- Orders no item refers to, per raw status.
SELECT status, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
GROUP BY status
