WITH
-- @warehouse
SELECT category,
       CAST(sum(CASE WHEN month_num = 1 THEN price ELSE 0 END) AS DECIMAL(20, 2)) AS jan,
       CAST(sum(CASE WHEN month_num = 2 THEN price ELSE 0 END) AS DECIMAL(20, 2)) AS feb,
       CAST(sum(CASE WHEN month_num = 3 THEN price ELSE 0 END) AS DECIMAL(20, 2)) AS mar,
       CAST(sum(CASE WHEN month_num = 4 THEN price ELSE 0 END) AS DECIMAL(20, 2)) AS apr,
       CAST(sum(CASE WHEN month_num = 5 THEN price ELSE 0 END) AS DECIMAL(20, 2)) AS may,
       CAST(sum(CASE WHEN month_num = 6 THEN price ELSE 0 END) AS DECIMAL(20, 2)) AS jun,
       CAST(sum(price) AS DECIMAL(20, 2)) AS half_year_total
FROM fact_t WHERE year = 2017 AND month_num BETWEEN 1 AND 6 AND category IS NOT NULL
GROUP BY category ORDER BY half_year_total DESC, category LIMIT 10
