-- Orders whose recorded item count differs from the items present.
WITH o AS (SELECT DISTINCT order_id, num_of_item FROM shop_orders),
     a AS (SELECT order_id, count(DISTINCT id) AS n FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.num_of_item, CAST(coalesce(a.n, 0) AS BIGINT) AS actual_items
FROM o LEFT JOIN a ON a.order_id = o.order_id
WHERE o.num_of_item IS NULL OR o.num_of_item <> coalesce(a.n, 0)
