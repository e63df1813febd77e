-- Daily distinct buyers over the trailing 30 days.
WITH r AS (SELECT user_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d FROM shop_orders
           WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM r),
ud AS (SELECT DISTINCT user_id, d FROM r)
SELECT cal.day,
       CAST((SELECT count(DISTINCT user_id) FROM ud WHERE ud.d BETWEEN cal.day - 29 AND cal.day) AS BIGINT) AS active_30d,
       CAST((SELECT count(*) FROM r WHERE r.d = cal.day) AS BIGINT) AS orders_on_day
FROM cal
