-- Missing values in key user columns and e-mail completeness.
WITH t AS (
  SELECT CAST(count(*) AS BIGINT) AS total_users,
         CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_id,
         CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_email,
         CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS null_age,
         CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_country,
         CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS null_gender,
         CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS null_created_at
  FROM shop_users
)
SELECT *, CASE WHEN total_users = 0 THEN NULL
               ELSE CAST((2 * CAST(total_users - null_email AS HUGEINT) * 1000 + total_users) // (2 * total_users) AS DOUBLE) / 10 END
            AS email_completeness_pct
FROM t
