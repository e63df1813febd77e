-- Items whose buyer differs from their order's buyer.
SELECT DISTINCT i.id AS item_id, i.order_id, i.user_id AS item_user_id, o.user_id AS order_user_id
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
WHERE i.user_id IS NOT NULL AND o.user_id IS NOT NULL AND i.user_id <> o.user_id
