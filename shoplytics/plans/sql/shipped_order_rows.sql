-- Shipped orders with a buyer, joined to buyer country and every item row.
SELECT o.order_id,
       CAST(o.shipped_at AT TIME ZONE 'UTC' AS DATE) - CAST(o.created_at AT TIME ZONE 'UTC' AS DATE) AS d_ship,
       CAST(o.delivered_at AT TIME ZONE 'UTC' AS DATE) - CAST(o.created_at AT TIME ZONE 'UTC' AS DATE) AS d_deliver,
       upper(regexp_replace(u.country, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS country,
       CAST(i.sale_price AS DECIMAL(18,6)) AS p, round(CAST(i.sale_price AS DECIMAL(18,6)), 2) AS p2, i.status AS istatus
FROM shop_orders o
JOIN shop_users u ON u.id = o.user_id
LEFT JOIN order_items i ON i.order_id = o.order_id
WHERE o.user_id IS NOT NULL AND o.shipped_at IS NOT NULL AND u.country IS NOT NULL
