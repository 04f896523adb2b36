WITH
-- @warehouse
SELECT year, count(*) AS num_sales, CAST(sum(price) AS DECIMAL(20, 2)) AS total_sales,
       CAST(sum(price) AS DOUBLE) / count(*) AS avg_price
FROM fact_t GROUP BY year ORDER BY year
