-- Identity clusters of user ids linked through shared normalised e-mails.
WITH RECURSIVE l AS (
  SELECT DISTINCT id AS user_id, lower(regexp_replace(email, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS e
  FROM shop_users WHERE id IS NOT NULL
), pairs AS (
  SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM l a JOIN l b ON a.e = b.e
  UNION SELECT user_id, user_id FROM l
), reach(a, b) AS (
  SELECT a, b FROM pairs
  UNION
  SELECT r.a, p.b FROM reach r JOIN pairs p ON p.a = r.b
), c AS (SELECT a AS user_id, min(b) AS cluster_id FROM reach GROUP BY a)
SELECT user_id, cluster_id, CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size FROM c
