-- Customer dimension: every user row with metrics and segments.
WITH m AS ({{customer_metrics}}), s AS ({{rfm_segments}})
SELECT u.id AS user_id,
       lower(regexp_replace(u.email, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS email,
       u.first_name, u.last_name, CAST(coalesce(u.age, 0) AS BIGINT) AS age,
       CASE WHEN u.age IS NULL OR u.age < 18 THEN 'unknown'
            WHEN u.age <= 25 THEN '18-25' WHEN u.age <= 35 THEN '26-35'
            WHEN u.age <= 45 THEN '36-45' WHEN u.age <= 60 THEN '46-60' ELSE '60+' END AS age_band,
       upper(regexp_replace(u.gender, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS gender,
       upper(regexp_replace(u.country, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS country,
       upper(regexp_replace(u.state, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS state,
       u.city, u.created_at AS user_created_at,
       CAST(year(CAST(u.created_at AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS signup_year,
       CAST(coalesce(m.order_count, 0) AS BIGINT) AS order_count,
       CAST(coalesce(m.completed_orders, 0) AS BIGINT) AS completed_orders,
       CAST(coalesce(m.days_inactive, 0) AS BIGINT) AS days_inactive,
       m.first_order_at, m.last_order_at,
       coalesce(m.gross_revenue, 0.0) AS gross_revenue, coalesce(m.net_revenue, 0.0) AS net_revenue,
       coalesce(m.lost_revenue, 0.0) AS lost_revenue, coalesce(m.avg_item_price, 0.0) AS avg_item_price,
       coalesce(s.recency_segment, 'no_purchase') AS recency_segment,
       coalesce(s.frequency_segment, 'no_purchase') AS frequency_segment,
       coalesce(s.value_segment, 'no_purchase') AS value_segment,
       CAST(DATE '2026-01-01' - CAST(u.created_at AT TIME ZONE 'UTC' AS DATE) AS BIGINT) AS tenure_days
FROM shop_users u
LEFT JOIN m ON m.user_id = u.id
LEFT JOIN s ON s.user_id = u.id
