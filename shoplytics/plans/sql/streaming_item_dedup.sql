-- One row per distinct item id (rows sharing an id are copies).
SELECT DISTINCT ON (id) id, order_id, user_id, product_id, status, created_at, shipped_at, delivered_at, returned_at, sale_price
FROM order_items
