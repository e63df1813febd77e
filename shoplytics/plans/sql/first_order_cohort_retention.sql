-- Retention of first-order-month cohorts.
WITH a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS m
  FROM shop_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), c AS (SELECT user_id, min(m) AS cohort_month FROM a GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS size FROM c GROUP BY 1),
k AS (
  SELECT c.cohort_month, (year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS months_since,
         count(*) AS active
  FROM a JOIN c USING (user_id) GROUP BY 1, 2
)
SELECT k.cohort_month, CAST(k.months_since AS BIGINT) AS months_since, CAST(s.size AS BIGINT) AS cohort_size,
       CAST(k.active AS BIGINT) AS active_customers,
       CAST((2 * CAST(k.active AS HUGEINT) * 1000 + s.size) // (2 * s.size) AS DOUBLE) / 10 AS retention_pct
FROM k JOIN s USING (cohort_month)
