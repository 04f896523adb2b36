WITH
-- @warehouse
SELECT customer_state AS state, count(*) AS num_sales, CAST(sum(price) AS DECIMAL(20, 2)) AS total_sales,
       count(DISTINCT customer_id) AS num_customers
FROM fact_t WHERE customer_state IN ('SP', 'RJ', 'MG') GROUP BY customer_state ORDER BY total_sales DESC, state
