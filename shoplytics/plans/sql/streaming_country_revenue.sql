-- Item revenue per buyer country (item's own buyer).
SELECT upper(regexp_replace(u.country, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS country,
       CAST(count(*) AS BIGINT) AS item_count,
       CAST(round(sum(CAST(i.sale_price AS DECIMAL(18,6))), 2) AS DOUBLE) AS gross_revenue,
       CAST(round(sum(CASE WHEN i.status IN ('Returned', 'Cancelled') THEN 0 ELSE CAST(i.sale_price AS DECIMAL(18,6)) END), 2) AS DOUBLE) AS net_revenue
FROM order_items i JOIN shop_users u ON u.id = i.user_id
WHERE i.user_id IS NOT NULL AND u.country IS NOT NULL
GROUP BY 1
