WITH
-- @warehouse
SELECT 'SP' AS state, customer_city AS city, count(*) AS num_sales, CAST(sum(price) AS DECIMAL(20, 2)) AS total_sales,
       count(DISTINCT customer_id) AS num_customers
FROM fact_t WHERE customer_state = 'SP' GROUP BY customer_city ORDER BY total_sales DESC, city ASC NULLS LAST LIMIT 10
