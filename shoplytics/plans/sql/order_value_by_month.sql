-- Average order value and items per order per order month.
WITH o AS (SELECT DISTINCT order_id, created_at FROM shop_orders WHERE created_at IS NOT NULL),
v AS (SELECT order_id, sum(CAST(sale_price AS DECIMAL(18,6))) AS val, count(*) AS n FROM order_items GROUP BY order_id),
m AS (
  SELECT CAST(date_trunc('month', CAST(o.created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
         count(*) AS k, sum(v.val) AS g, CAST(sum(v.n) AS HUGEINT) AS items
  FROM o JOIN v ON v.order_id = o.order_id GROUP BY 1
)
SELECT month, CAST(k AS BIGINT) AS order_count, CAST(round(g, 2) AS DOUBLE) AS gross_revenue,
       sign(g) * CAST((2 * abs(CAST(g * 1000000 AS HUGEINT)) + k * 10000) // (2 * k * 10000) AS DOUBLE) / 100 AS avg_order_value,
       CAST((2 * items * 100 + k) // (2 * k) AS DOUBLE) / 100 AS avg_items_per_order
FROM m
