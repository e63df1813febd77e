-- Quintile scores of every buyer with a last order time.
WITH m AS (SELECT * FROM ({{customer_metrics}}) WHERE days_inactive IS NOT NULL),
s AS (
  SELECT user_id,
         CAST(ntile(5) OVER (ORDER BY days_inactive DESC, user_id ASC) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY order_count ASC, user_id ASC) AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY coalesce(net_revenue, 0) ASC, user_id ASC) AS INTEGER) AS m_score
  FROM m
)
SELECT user_id, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code
FROM s
