-- Every customer on the last day of every month.
WITH o AS (
  SELECT DISTINCT user_id, CAST(created_at AS DATE) AS day FROM shop_orders
  WHERE user_id IS NOT NULL AND CAST(created_at AS DATE) < DATE '2026-01-01'
),
m AS (
  SELECT CAST(unnest(generate_series((SELECT date_trunc('month', min(day)) FROM o), TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
),
a AS (
  SELECT m.month, o.user_id,
         bool_or(day < m.month AND day >= m.month - 91) AS opening,
         bool_or(day <= last_day(m.month) AND day >= last_day(m.month) - 90) AS closing,
         min(day) >= m.month AS fresh
  FROM m JOIN o ON o.day <= last_day(m.month) GROUP BY m.month, o.user_id
)
SELECT month, count(*) FILTER (opening) AS opening_customers, count(*) FILTER (fresh) AS new_customers,
       count(*) FILTER (closing AND NOT opening AND NOT fresh) AS won_back_customers,
       count(*) FILTER (opening AND NOT closing) AS lost_customers, count(*) FILTER (closing) AS closing_customers,
       round(count(*) FILTER (opening AND NOT closing) * 100.0 / nullif(count(*) FILTER (opening), 0), 1) AS churn_pct
FROM a GROUP BY month
