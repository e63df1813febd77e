-- Orders that had not left by the end of the third day after their own, as of the latest order.
SELECT DISTINCT order_id, user_id, created_at AS order_created_at, CAST(created_at AS DATE) + 4 AS alert_date, shipped_at
FROM shop_orders
WHERE status IS DISTINCT FROM 'Cancelled'
  AND (shipped_at IS NULL OR CAST(shipped_at AS DATE) >= CAST(created_at AS DATE) + 4)
  AND CAST(created_at AS DATE) + 4 <= (SELECT CAST(max(created_at) AS DATE) FROM shop_orders)
