-- Order table health counts.
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS orders_without_user,
       CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS orders_without_created_at,
       CAST(count(*) FILTER (WHERE shipped_at IS NULL) AS BIGINT) AS orders_without_shipped_at,
       CAST(count(*) FILTER (WHERE delivered_at IS NULL) AS BIGINT) AS orders_without_delivered_at,
       CAST(count(*) FILTER (WHERE status = 'Complete') AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE status = 'Cancelled') AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE status = 'Returned') AS BIGINT) AS returned,
       CAST(count(*) FILTER (WHERE status = 'Processing') AS BIGINT) AS processing,
       CAST(count(*) FILTER (WHERE status = 'Shipped') AS BIGINT) AS shipped
FROM shop_orders
