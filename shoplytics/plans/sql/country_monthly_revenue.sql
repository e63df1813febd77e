-- Item revenue per buyer country (via the order's buyer) and item month.
SELECT upper(regexp_replace(u.country, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS country,
       CAST(date_trunc('month', CAST(i.created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS item_count,
       CAST(round(sum(CAST(i.sale_price AS DECIMAL(18,6))), 2) AS DOUBLE) AS gross_revenue,
       CAST(round(sum(CASE WHEN i.status IN ('Returned', 'Cancelled') THEN 0 ELSE CAST(i.sale_price AS DECIMAL(18,6)) END), 2) AS DOUBLE) AS net_revenue
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id JOIN shop_users u ON u.id = o.user_id
WHERE i.order_id IS NOT NULL AND u.country IS NOT NULL
GROUP BY 1, 2
