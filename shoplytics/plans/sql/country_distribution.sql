-- Most common raw country values and their share of all user rows.
WITH g AS (SELECT country, count(*) AS n FROM shop_users GROUP BY country),
     t AS (SELECT sum(n) AS total FROM g)
SELECT country, CAST(n AS BIGINT) AS user_count,
       CAST((2 * CAST(n AS HUGEINT) * 10000 + total) // (2 * total) AS DOUBLE) / 100 AS pct_of_total
FROM g, t
ORDER BY user_count DESC, country ASC NULLS LAST
LIMIT 20
