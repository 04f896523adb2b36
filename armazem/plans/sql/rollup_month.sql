WITH
-- @warehouse
SELECT year, quarter, month_name, count(*) AS num_sales, CAST(sum(price) AS DECIMAL(20, 2)) AS total_sales,
       CAST(sum(price) AS DOUBLE) / count(*) AS avg_price
FROM fact_t WHERE year = 2017 GROUP BY year, quarter, month_num, month_name ORDER BY month_num
