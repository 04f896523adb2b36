WITH
-- @warehouse
SELECT CASE WHEN is_weekend THEN 'Weekend' ELSE 'Giorni Feriali' END AS day_type, count(*) AS num_sales,
       CAST(sum(price) AS DECIMAL(20, 2)) AS total_sales, CAST(sum(price) AS DOUBLE) / count(*) AS avg_ticket,
       CAST(sum(review_score) AS DOUBLE) / count(review_score) AS avg_satisfaction,
       count(DISTINCT customer_id) AS unique_customers
FROM fact_t GROUP BY 1 ORDER BY total_sales DESC, day_type
