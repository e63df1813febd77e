-- Customers and net revenue per segment combination.
WITH c AS ({{customer_360}})
SELECT recency_segment, frequency_segment, value_segment, CAST(count(*) AS BIGINT) AS customer_count,
       CAST(round(sum(CAST(net_revenue AS DECIMAL(18,2))), 2) AS DOUBLE) AS net_revenue
FROM c GROUP BY 1, 2, 3
