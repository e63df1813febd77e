-- Item returns per buyer country.
WITH r AS (
  SELECT upper(regexp_replace(u.country, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS country,
         i.status, CAST(i.sale_price AS DECIMAL(18,6)) AS p
  FROM order_items i JOIN shop_users u ON u.id = i.user_id
  WHERE i.order_id IS NOT NULL AND i.user_id IS NOT NULL AND u.country IS NOT NULL
), t AS (SELECT country, count(*) AS n, count(*) FILTER (WHERE status = 'Returned') AS k,
                sum(p) FILTER (WHERE status = 'Returned') AS v FROM r GROUP BY 1)
SELECT country, CAST(n AS BIGINT) AS item_count, CAST(k AS BIGINT) AS returned_items,
       CAST((2 * CAST(k AS HUGEINT) * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS return_rate_pct,
       CAST(round(coalesce(v, 0), 2) AS DOUBLE) AS returned_value
FROM t
