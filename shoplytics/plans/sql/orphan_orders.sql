-- Orders whose buyer is missing or unknown.
SELECT CAST(count(*) AS BIGINT) AS orphan_orders
FROM shop_orders o
WHERE o.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.id = o.user_id)
