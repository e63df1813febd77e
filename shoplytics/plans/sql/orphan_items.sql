-- Items without an order id or with an unknown order, and their revenue.
WITH flagged AS (
  SELECT i.sale_price, i.order_id IS NULL AS missing,
         i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) AS unknown
  FROM order_items i
)
SELECT CAST(count(*) FILTER (WHERE missing) AS BIGINT) AS items_without_order_id,
       CAST(count(*) FILTER (WHERE unknown) AS BIGINT) AS items_with_unknown_order,
       CAST(round(sum(CAST(sale_price AS DECIMAL(18,6))) FILTER (WHERE missing OR unknown), 2) AS DOUBLE) AS orphan_revenue
FROM flagged
