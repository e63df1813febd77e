-- The 100 products with the highest net revenue.
WITH p AS (
  SELECT product_id, count(*) AS n,
         coalesce(round(sum(CAST(sale_price AS DECIMAL(18,6))), 2), 0) AS g,
         coalesce(round(sum(CAST(sale_price AS DECIMAL(18,6))) FILTER (WHERE status IS NULL OR status NOT IN ('Returned', 'Cancelled')), 2), 0) AS nt
  FROM order_items WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT CAST(row_number() OVER (ORDER BY nt DESC, product_id ASC) AS BIGINT) AS rank, product_id,
       CAST(n AS BIGINT) AS item_count, CAST(g AS DOUBLE) AS gross_revenue, CAST(nt AS DOUBLE) AS net_revenue
FROM p ORDER BY rank LIMIT 100
