WITH
-- @warehouse
SELECT customer_state, seller_state, count(*) AS total_sales,
       CAST(sum(distance) AS DOUBLE) / count(distance) AS avg_distance,
       count(*) FILTER (WHERE is_cross_state_sale) AS cross_state_sales,
       CAST(sum(price) AS DECIMAL(20, 2)) AS total_revenue,
       CAST(sum(freight_value) AS DOUBLE) / count(freight_value) AS avg_freight
FROM fact GROUP BY customer_state, seller_state
