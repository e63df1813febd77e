-- Orders with backwards logistics times or predating the buyer's signup.
SELECT CAST(count(*) FILTER (WHERE shipped_at < created_at) AS BIGINT) AS shipped_before_created,
       CAST(count(*) FILTER (WHERE delivered_at < shipped_at) AS BIGINT) AS delivered_before_shipped,
       CAST(count(*) FILTER (WHERE returned_at < delivered_at) AS BIGINT) AS returned_before_delivered,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM shop_users u
                                           WHERE u.id = o.user_id AND u.created_at > o.created_at)) AS BIGINT)
         AS order_before_signup
FROM shop_orders o
