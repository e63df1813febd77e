-- What user cleaning changes.
WITH t AS (
  SELECT age, regexp_replace(country, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') AS c FROM shop_users
)
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS null_age_before,
       CAST(count(*) FILTER (WHERE c <> upper(c)) AS BIGINT) AS country_case_variants,
       CAST(count(*) FILTER (WHERE age IS NULL OR age = 0) AS BIGINT) AS replaced_by_zero,
       CAST(count(*) FILTER (WHERE age IS NULL OR age < 18) AS BIGINT) AS without_age_band
FROM t
