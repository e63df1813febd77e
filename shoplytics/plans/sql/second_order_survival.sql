-- Kaplan-Meier estimate of the wait for a second order, per year of the first order.
WITH placed AS (
  SELECT DISTINCT order_id, user_id, created_at FROM shop_orders
  WHERE user_id IS NOT NULL AND created_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
),
ranked AS (
  SELECT user_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
         row_number() OVER (PARTITION BY user_id ORDER BY created_at, order_id) AS k
  FROM placed
),
waits AS (
  SELECT year(min(day)) AS cohort_year, max(k) > 1 AS ended,
         date_diff('day', min(day), CASE WHEN max(k) > 1 THEN max(day) ELSE DATE '2026-01-01' END) AS days
  FROM ranked WHERE k <= 2 GROUP BY user_id
),
steps AS (
  SELECT w.cohort_year, w.days, w.second_orders,
         (SELECT count(*) FROM waits o WHERE o.cohort_year = w.cohort_year AND o.days >= w.days) AS at_risk
  FROM (SELECT cohort_year, days, count(*) AS second_orders FROM waits WHERE ended GROUP BY ALL) w
)
SELECT cohort_year, days, at_risk, second_orders,
       product(1 - second_orders / at_risk) OVER (PARTITION BY cohort_year ORDER BY days) AS share_waiting
FROM steps
