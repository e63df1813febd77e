-- Products in a buyer's very next order after one with a given product, for at least two buyers.
WITH lines AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
placed AS (
  SELECT DISTINCT order_id, user_id, created_at FROM shop_orders
  WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND order_id IN (SELECT order_id FROM lines)
),
steps AS (
  SELECT user_id, order_id, lead(order_id) OVER (PARTITION BY user_id ORDER BY created_at, order_id) AS next_order FROM placed
),
had AS (SELECT s.user_id, s.next_order, l.product_id FROM steps s JOIN lines l USING (order_id) WHERE next_order IS NOT NULL),
buyers AS (SELECT product_id, count(DISTINCT user_id) AS product_buyers FROM had GROUP BY ALL)
SELECT h.product_id, n.product_id AS next_product_id, count(DISTINCT h.user_id) AS buyer_count, any_value(product_buyers) AS product_buyers,
       count(DISTINCT h.user_id) / any_value(product_buyers) AS next_share
FROM had h JOIN lines n ON n.order_id = h.next_order JOIN buyers b ON b.product_id = h.product_id
GROUP BY h.product_id, n.product_id HAVING count(DISTINCT h.user_id) >= 2
