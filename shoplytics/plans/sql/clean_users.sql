-- Silver user view.
SELECT id AS user_id,
       lower(regexp_replace(email, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS email,
       first_name, last_name, CAST(coalesce(age, 0) AS BIGINT) AS age, gender,
       upper(regexp_replace(country, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS country,
       upper(regexp_replace(state, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS state,
       city, postal_code, created_at,
       CAST(year(CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS signup_year,
       CASE WHEN age IS NULL OR age < 18 THEN 'unknown'
            WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35'
            WHEN age <= 45 THEN '36-45' WHEN age <= 60 THEN '46-60' ELSE '60+' END AS age_band
FROM shop_users
WHERE id IS NOT NULL
