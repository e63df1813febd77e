-- Silver item view.
SELECT id AS item_id, order_id, user_id, product_id, status,
       CAST(round(CAST(sale_price AS DECIMAL(18,6)), 2) AS DOUBLE) AS sale_price,
       created_at, shipped_at, delivered_at, returned_at,
       coalesce(status = 'Returned', false) AS is_returned,
       CASE WHEN status = 'Returned' THEN 0.0 ELSE CAST(round(CAST(sale_price AS DECIMAL(18,6)), 2) AS DOUBLE) END AS net_revenue
FROM order_items
WHERE order_id IS NOT NULL AND user_id IS NOT NULL
