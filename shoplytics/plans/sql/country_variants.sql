-- Raw country spellings and their trimmed upper-case form.
SELECT country AS country_raw,
       upper(regexp_replace(country, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS country_std,
       CAST(count(*) AS BIGINT) AS occurrences
FROM shop_users
GROUP BY 1, 2
ORDER BY occurrences DESC, country_raw ASC NULLS LAST
LIMIT 20
