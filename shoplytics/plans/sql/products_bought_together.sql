-- Product pairs in two baskets or more.
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
t AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT t.a AS product_a, t.b AS product_b, t.n AS orders_together, p.n AS orders_a, q.n AS orders_b,
       CAST(t.n * (SELECT count(DISTINCT order_id) FROM b) AS DOUBLE) / (p.n * q.n) AS lift
FROM t JOIN n p ON p.product_id = t.a JOIN n q ON q.product_id = t.b WHERE t.n >= 2
