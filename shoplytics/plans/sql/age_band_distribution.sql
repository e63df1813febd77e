-- Users per age band.
WITH b AS (
  SELECT CASE WHEN age IS NULL OR age < 18 THEN 'unknown'
              WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35'
              WHEN age <= 45 THEN '36-45' WHEN age <= 60 THEN '46-60' ELSE '60+' END AS age_band
  FROM shop_users WHERE id IS NOT NULL
), g AS (SELECT age_band, count(*) AS n FROM b GROUP BY 1), t AS (SELECT sum(n) AS total FROM g)
SELECT age_band, CAST(n AS BIGINT) AS user_count,
       CAST((2 * CAST(n AS HUGEINT) * 10000 + total) // (2 * total) AS DOUBLE) / 100 AS pct_of_users
FROM g, t
