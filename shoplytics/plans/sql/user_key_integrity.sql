-- Whether shop_users.id is a true key.
WITH t AS (
  SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids
  FROM shop_users
)
SELECT total_rows, distinct_ids, total_rows - distinct_ids AS duplicate_rows,
       CASE WHEN total_rows = 0 THEN NULL
            ELSE CAST((2 * CAST(distinct_ids AS HUGEINT) * 10000 + total_rows) // (2 * total_rows) AS DOUBLE) / 100 END
         AS integrity_pct
FROM t
