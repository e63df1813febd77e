-- Clean items with their clean order and clean user.
WITH ci AS ({{clean_items}}), co AS ({{clean_orders}}), cu AS ({{clean_users}})
SELECT ci.item_id, ci.order_id, ci.user_id, ci.product_id,
       cu.email, cu.country, cu.state, cu.city, cu.age, cu.gender, cu.age_band, cu.signup_year,
       cu.created_at AS user_created_at,
       co.order_status, co.num_of_item, co.order_created_at, co.shipped_at, co.delivered_at, co.returned_at,
       co.days_to_ship, co.days_to_deliver, co.is_late,
       ci.status AS item_status, ci.sale_price, ci.net_revenue, ci.is_returned
FROM ci LEFT JOIN co ON co.order_id = ci.order_id
        LEFT JOIN cu ON cu.user_id = ci.user_id
