-- Normalised e-mails on more than one user row.
SELECT lower(regexp_replace(email, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS normalised_email,
       CAST(count(*) AS BIGINT) AS registrations
FROM shop_users
GROUP BY 1
HAVING count(*) > 1
ORDER BY registrations DESC, normalised_email ASC NULLS LAST
LIMIT 20
