-- Fully repeated rows per raw table.
SELECT 'shop_users' AS source, CAST((SELECT count(*) FROM shop_users) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM shop_users)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM shop_users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_users)) AS BIGINT) AS repeated_rows
UNION ALL
SELECT 'shop_orders', (SELECT count(*) FROM shop_orders),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)),
       (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))
UNION ALL
SELECT 'order_items', (SELECT count(*) FROM order_items),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)),
       (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))
