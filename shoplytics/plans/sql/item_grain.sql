-- Order ids occurring most often among order items (NULL is a group).
SELECT order_id, CAST(count(*) AS BIGINT) AS row_count
FROM order_items
GROUP BY order_id
ORDER BY row_count DESC, order_id ASC NULLS LAST
LIMIT 10
