-- Orders with the newest registration of their buyer that is not later than the order.
WITH details AS (
  SELECT id, created_at AS registered_at,
         min(lower(regexp_replace(email, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g'))) AS email,
         min(upper(regexp_replace(country, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g'))) AS country
  FROM shop_users WHERE id IS NOT NULL GROUP BY ALL
),
placed AS (SELECT DISTINCT order_id, user_id, created_at FROM shop_orders WHERE user_id IS NOT NULL)
SELECT o.order_id, o.user_id, o.created_at AS order_created_at, d.registered_at, d.email, d.country
FROM placed o LEFT JOIN details d
  ON d.id = o.user_id AND o.created_at IS NOT NULL AND (d.registered_at IS NULL OR d.registered_at <= o.created_at)
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY d.registered_at DESC NULLS LAST) = 1
