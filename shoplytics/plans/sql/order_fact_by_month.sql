-- The order fact per order month; other months are looked up by date.
WITH m AS (
  SELECT CAST(date_trunc('month', order_created_at) AS DATE) AS month, count(*) AS n,
         sum(CAST(gross_revenue AS DECIMAL(18,2))) AS g, sum(CAST(net_revenue AS DECIMAL(18,2))) AS k,
         sum(CAST(lost_revenue AS DECIMAL(18,2))) AS l
  FROM ({{order_fact}}) GROUP BY 1
)
SELECT m.month, m.n AS order_count, CAST(m.g AS DOUBLE) AS gross_revenue, CAST(m.k AS DOUBLE) AS net_revenue,
       CAST(m.l AS DOUBLE) AS lost_revenue, CAST(p.g AS DOUBLE) AS prev_month_revenue,
       round(CAST((m.g - p.g) * 100 AS DOUBLE) / CAST(nullif(p.g, 0) AS DOUBLE), 1) AS mom_pct,
       CAST(y.g AS DOUBLE) AS prev_year_revenue,
       round(CAST((m.g - y.g) * 100 AS DOUBLE) / CAST(nullif(y.g, 0) AS DOUBLE), 1) AS yoy_pct,
       CASE WHEN m.month IS NOT NULL THEN (
         SELECT round(CAST(sum(r.g) AS DOUBLE) / count(*), 2) FROM m r
         WHERE r.month BETWEEN m.month - INTERVAL 2 MONTH AND m.month) END AS moving_avg_3m
FROM m LEFT JOIN m p ON p.month = m.month - INTERVAL 1 MONTH LEFT JOIN m y ON y.month = m.month - INTERVAL 1 YEAR
