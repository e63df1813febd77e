-- Order ids with the most rows in shop_orders.
SELECT order_id, CAST(count(*) AS BIGINT) AS row_count
FROM shop_orders
GROUP BY order_id
ORDER BY row_count DESC, order_id ASC NULLS LAST
LIMIT 10
