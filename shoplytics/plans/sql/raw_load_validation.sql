-- Rows and declared columns per raw table.
SELECT 'shop_users' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(12 AS BIGINT) AS column_count FROM shop_users
UNION ALL SELECT 'shop_orders', count(*), 9 FROM shop_orders
UNION ALL SELECT 'order_items', count(*), 10 FROM order_items
