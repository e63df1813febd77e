-- Age extremes, mean and invalid ages.
SELECT CAST(min(age) AS BIGINT) AS min_age, CAST(max(age) AS BIGINT) AS max_age,
       CAST(avg(age) AS DOUBLE) AS avg_age,
       CAST(count(*) FILTER (WHERE age < 0 OR age > 120) AS BIGINT) AS invalid_ages
FROM shop_users
