-- Monthly growth by row offsets.
WITH m AS ({{monthly_measures}}),
w AS (
  SELECT *, lag(g, 1) OVER (ORDER BY month ASC NULLS FIRST) AS p1, lag(g, 12) OVER (ORDER BY month ASC NULLS FIRST) AS p12,
         sum(g) OVER (ORDER BY month ASC NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ms,
         count(g) OVER (ORDER BY month ASC NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS mc
  FROM m
)
SELECT month, gross_revenue, net_revenue, lost_revenue, order_count, active_customers, new_customers,
       CAST(p1 AS DOUBLE) AS prev_month_revenue,
       CASE WHEN p1 = 0 THEN NULL ELSE sign((g - p1) * p1) * CAST((2 * abs(CAST((g - p1) * 100 AS HUGEINT)) * 1000 + abs(CAST(p1 * 100 AS HUGEINT))) // (2 * abs(CAST(p1 * 100 AS HUGEINT))) AS DOUBLE) / 10 END AS mom_pct,
       CAST(p12 AS DOUBLE) AS prev_year_revenue,
       CASE WHEN p12 = 0 THEN NULL ELSE sign((g - p12) * p12) * CAST((2 * abs(CAST((g - p12) * 100 AS HUGEINT)) * 1000 + abs(CAST(p12 * 100 AS HUGEINT))) // (2 * abs(CAST(p12 * 100 AS HUGEINT))) AS DOUBLE) / 10 END AS yoy_pct,
       CASE WHEN mc = 0 THEN NULL ELSE sign(ms) * CAST((2 * abs(CAST(ms * 100 AS HUGEINT)) + mc) // (2 * mc) AS DOUBLE) / 100 END AS moving_avg_3m
FROM w
