-- The 100 buyers with the highest net revenue.
WITH m AS ({{customer_metrics}})
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC NULLS LAST, user_id ASC) AS BIGINT) AS rank,
       user_id, net_revenue, order_count, last_order_at
FROM m
ORDER BY rank
LIMIT 100
