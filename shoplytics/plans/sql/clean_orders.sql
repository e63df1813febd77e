-- Silver order view with shipping SLA.
SELECT order_id, user_id, status AS order_status, num_of_item, created_at AS order_created_at,
       shipped_at, delivered_at, returned_at,
       CAST(CAST(shipped_at AT TIME ZONE 'UTC' AS DATE) - CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS BIGINT) AS days_to_ship,
       CAST(CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) - CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS BIGINT) AS days_to_deliver,
       coalesce(CAST(shipped_at AT TIME ZONE 'UTC' AS DATE) - CAST(created_at AT TIME ZONE 'UTC' AS DATE) > 3, false) AS is_late
FROM shop_orders
WHERE user_id IS NOT NULL
