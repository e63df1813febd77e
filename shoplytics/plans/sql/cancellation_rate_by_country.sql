-- Cancelled and returned order shares per buyer country.
WITH r AS (
  SELECT upper(regexp_replace(u.country, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS country,
         o.order_id, o.status
  FROM shop_orders o JOIN shop_users u ON u.id = o.user_id
  WHERE o.user_id IS NOT NULL AND u.country IS NOT NULL
), t AS (SELECT country, count(DISTINCT order_id) AS n,
                count(DISTINCT CASE WHEN status = 'Cancelled' THEN order_id END) AS c,
                count(DISTINCT CASE WHEN status = 'Returned' THEN order_id END) AS rt FROM r GROUP BY 1)
SELECT country, CAST(n AS BIGINT) AS order_count, CAST(c AS BIGINT) AS cancelled_orders, CAST(rt AS BIGINT) AS returned_orders,
       CAST((2 * CAST(c AS HUGEINT) * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS cancel_pct,
       CAST((2 * CAST(rt AS HUGEINT) * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS return_pct
FROM t
