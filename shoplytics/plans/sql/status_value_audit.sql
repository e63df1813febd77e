-- Raw status values per source with counts and canonical flag.
SELECT source, status, CAST(count(*) AS BIGINT) AS row_count,
       coalesce(status IN ('Complete', 'Cancelled', 'Returned', 'Processing', 'Shipped'), false) AS is_canonical
FROM (SELECT 'shop_orders' AS source, status FROM shop_orders
      UNION ALL SELECT 'order_items', status FROM order_items)
GROUP BY source, status
