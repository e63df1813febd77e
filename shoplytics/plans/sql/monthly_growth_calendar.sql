-- Monthly growth on a gap-free calendar.
WITH m AS (SELECT * FROM ({{monthly_measures}}) WHERE month IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
f AS (
  SELECT cal.month, coalesce(m.g, CASE WHEN m.month IS NULL THEN 0 END) AS g,
         CASE WHEN m.month IS NULL THEN 0.0 ELSE m.gross_revenue END AS gross_revenue,
         CASE WHEN m.month IS NULL THEN 0.0 ELSE m.net_revenue END AS net_revenue,
         CASE WHEN m.month IS NULL THEN 0.0 ELSE m.lost_revenue END AS lost_revenue,
         CAST(coalesce(m.order_count, 0) AS BIGINT) AS order_count,
         CAST(coalesce(m.active_customers, 0) AS BIGINT) AS active_customers,
         CAST(coalesce(m.new_customers, 0) AS BIGINT) AS new_customers
  FROM cal LEFT JOIN m ON m.month = cal.month
),
w AS (
  SELECT *, (SELECT g FROM f f2 WHERE f2.month = f.month - INTERVAL 1 MONTH) AS p1,
         (SELECT g FROM f f2 WHERE f2.month = f.month - INTERVAL 12 MONTH) AS p12,
         (SELECT sum(g) FROM f f2 WHERE f2.month BETWEEN f.month - INTERVAL 2 MONTH AND f.month) AS ms,
         (SELECT count(g) FROM f f2 WHERE f2.month BETWEEN f.month - INTERVAL 2 MONTH AND f.month) AS mc
  FROM f
)
SELECT month, gross_revenue, net_revenue, lost_revenue, order_count, active_customers, new_customers,
       CAST(p1 AS DOUBLE) AS prev_month_revenue,
       CASE WHEN p1 = 0 THEN NULL ELSE sign((g - p1) * p1) * CAST((2 * abs(CAST((g - p1) * 100 AS HUGEINT)) * 1000 + abs(CAST(p1 * 100 AS HUGEINT))) // (2 * abs(CAST(p1 * 100 AS HUGEINT))) AS DOUBLE) / 10 END AS mom_pct,
       CAST(p12 AS DOUBLE) AS prev_year_revenue,
       CASE WHEN p12 = 0 THEN NULL ELSE sign((g - p12) * p12) * CAST((2 * abs(CAST((g - p12) * 100 AS HUGEINT)) * 1000 + abs(CAST(p12 * 100 AS HUGEINT))) // (2 * abs(CAST(p12 * 100 AS HUGEINT))) AS DOUBLE) / 10 END AS yoy_pct,
       CASE WHEN mc = 0 THEN NULL ELSE sign(ms) * CAST((2 * abs(CAST(ms * 100 AS HUGEINT)) + mc) // (2 * mc) AS DOUBLE) / 100 END AS moving_avg_3m
FROM w
