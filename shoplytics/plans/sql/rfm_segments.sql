-- Fixed-threshold recency, frequency and value segments per buyer.
WITH m AS ({{customer_metrics}})
SELECT user_id, days_inactive, order_count, net_revenue,
       CASE WHEN days_inactive IS NULL THEN 'no_purchase' WHEN days_inactive <= 30 THEN 'active'
            WHEN days_inactive <= 90 THEN 'at_risk' ELSE 'churned' END AS recency_segment,
       CASE WHEN order_count IS NULL THEN 'no_purchase' WHEN order_count >= 5 THEN 'very_frequent'
            WHEN order_count >= 3 THEN 'frequent' WHEN order_count = 2 THEN 'occasional' ELSE 'one_time' END AS frequency_segment,
       CASE WHEN net_revenue IS NULL OR net_revenue = 0 THEN 'no_purchase' WHEN net_revenue >= 500 THEN 'premium'
            WHEN net_revenue >= 200 THEN 'high' WHEN net_revenue >= 50 THEN 'medium' ELSE 'low' END AS value_segment
FROM m
