-- User ids on more than one row.
SELECT id, CAST(count(*) AS BIGINT) AS occurrences
FROM shop_users
GROUP BY id
HAVING count(*) > 1
ORDER BY occurrences DESC, id ASC NULLS LAST
LIMIT 20
