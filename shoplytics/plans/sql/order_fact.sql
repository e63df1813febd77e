-- One row per clean order with its buyer's latest country, value and SLA.
WITH co AS (SELECT DISTINCT * FROM ({{clean_orders}})),
u AS (
  SELECT id, country FROM (
    SELECT id, country, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, country) AS place
    FROM (SELECT id, created_at, upper(regexp_replace(country, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS country
          FROM shop_users WHERE country IS NOT NULL)
  ) WHERE place = 1
),
t AS (
  SELECT order_id, count(*) AS n, sum(CAST(sale_price AS DECIMAL(18,6))) AS g,
         sum(CASE WHEN status IN ('Returned', 'Cancelled') THEN CAST(sale_price AS DECIMAL(18,6)) END) AS l,
         count(sale_price) AS c
  FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT co.order_id, co.user_id,
       u.country,
       co.order_status, co.order_created_at, CAST(coalesce(t.n, 0) AS BIGINT) AS item_count,
       CAST(round(coalesce(t.g, 0), 2) AS DOUBLE) AS gross_revenue,
       CAST(round(coalesce(t.g, 0) - coalesce(t.l, 0), 2) AS DOUBLE) AS net_revenue,
       CAST(round(coalesce(t.l, 0), 2) AS DOUBLE) AS lost_revenue,
       CASE WHEN coalesce(t.c, 0) = 0 THEN NULL ELSE sign(t.g) * CAST((2 * abs(CAST(t.g * 1000000 AS HUGEINT)) + t.c * 10000) // (2 * t.c * 10000) AS DOUBLE) / 100 END AS avg_item_price,
       co.days_to_ship, co.days_to_deliver, co.is_late
FROM co LEFT JOIN u ON u.id = co.user_id
        LEFT JOIN t ON t.order_id = co.order_id
