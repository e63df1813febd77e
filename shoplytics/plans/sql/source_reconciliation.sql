-- Distinct orders and item revenue per source table.
SELECT 'order_items' AS source,
       CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders,
       CAST(round(sum(CAST(sale_price AS DECIMAL(18,6))), 2) AS DOUBLE) AS total_revenue
FROM order_items
UNION ALL
SELECT 'shop_orders', CAST(count(DISTINCT order_id) AS BIGINT), CAST(NULL AS DOUBLE)
FROM shop_orders
