-- Item revenue by the first cause of loss that fits.
WITH i AS (SELECT *, row_number() OVER (PARTITION BY id) AS copy FROM order_items),
c AS (
  SELECT CASE WHEN copy > 1 THEN 1 WHEN order_id IS NULL THEN 2
              WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 3
              WHEN order_id NOT IN (SELECT order_id FROM shop_orders WHERE user_id IS NOT NULL) THEN 4
              WHEN order_id NOT IN (SELECT order_id FROM shop_orders WHERE user_id IN (SELECT id FROM shop_users WHERE id IS NOT NULL)) THEN 5
              WHEN status = 'Returned' THEN 6 WHEN status = 'Cancelled' THEN 7 ELSE 8 END AS step,
         CAST(sale_price AS DECIMAL(18,6)) AS price
  FROM i
)
SELECT s.step, s.category, count(c.step) AS item_rows, CAST(round(coalesce(sum(price), 0), 2) AS DOUBLE) AS revenue
FROM (SELECT generate_subscripts(n, 1) AS step, unnest(n) AS category FROM (SELECT ['repeated_row', 'no_order_id',
  'unknown_order', 'no_buyer', 'unregistered_buyer', 'returned', 'cancelled', 'net'] AS n)) s
LEFT JOIN c ON c.step = s.step GROUP BY ALL
