-- Age imputation and signup year on the first ten users by id.
SELECT id, CAST(coalesce(age, 0) AS BIGINT) AS age_clean,
       CAST(year(CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS signup_year,
       created_at AS signup_at
FROM shop_users
ORDER BY id ASC NULLS LAST, created_at ASC NULLS LAST
LIMIT 10
