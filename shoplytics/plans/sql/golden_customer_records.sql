-- One record per cluster of accounts that share e-mails.
WITH c AS ({{user_identity_clusters}}), f AS ({{order_fact}}),
p AS (
  SELECT c.cluster_id AS customer_id, count(DISTINCT c.user_id) AS account_count,
         first(lower(regexp_replace(email, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) ORDER BY u.created_at DESC NULLS LAST, lower(regexp_replace(email, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g'))) FILTER (WHERE email IS NOT NULL) AS email,
         first(first_name ORDER BY u.created_at DESC NULLS LAST, first_name) FILTER (WHERE first_name IS NOT NULL) AS first_name, first(last_name ORDER BY u.created_at DESC NULLS LAST, last_name) FILTER (WHERE last_name IS NOT NULL) AS last_name,
         first(upper(regexp_replace(country, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) ORDER BY u.created_at DESC NULLS LAST, upper(regexp_replace(country, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g'))) FILTER (WHERE country IS NOT NULL) AS country
  FROM shop_users u JOIN c ON c.user_id = u.id GROUP BY 1
),
o AS (
  SELECT c.cluster_id AS customer_id, count(*) AS n, max(order_created_at) AS last_at,
         sum(CAST(net_revenue AS DECIMAL(18,2))) AS net
  FROM f JOIN c ON c.user_id = f.user_id GROUP BY 1
),
v AS (
  SELECT p.*, coalesce(o.n, 0) AS order_count, o.last_at AS last_order_at, CAST(coalesce(o.net, 0) AS DOUBLE) AS net_revenue,
         date_diff('day', CAST(o.last_at AS DATE), DATE '2026-01-01') AS d
  FROM p LEFT JOIN o ON o.customer_id = p.customer_id
)
SELECT customer_id, account_count, email, first_name, last_name, country, order_count, last_order_at, net_revenue,
       CASE WHEN d IS NULL THEN 'no_purchase' WHEN d <= 30 THEN 'active' WHEN d <= 90 THEN 'at_risk' ELSE 'churned' END AS recency_segment,
       CASE WHEN order_count = 0 THEN 'no_purchase' WHEN order_count >= 5 THEN 'very_frequent' WHEN order_count >= 3 THEN 'frequent'
            WHEN order_count = 2 THEN 'occasional' ELSE 'one_time' END AS frequency_segment,
       CASE WHEN order_count = 0 OR net_revenue = 0 THEN 'no_purchase' WHEN net_revenue >= 500 THEN 'premium'
            WHEN net_revenue >= 200 THEN 'high' WHEN net_revenue >= 50 THEN 'medium' ELSE 'low' END AS value_segment
FROM v
