WITH
-- @warehouse
SELECT year, month_name, num_sales, total_sales, prev_month_sales,
       CASE WHEN prev_month_sales <> 0 THEN CAST(CAST((sign((CAST((total_sales - prev_month_sales) * 100 AS HUGEINT) * 10000)) * sign(CAST(prev_month_sales * 100 AS HUGEINT)) * ((2 * abs((CAST((total_sales - prev_month_sales) * 100 AS HUGEINT) * 10000)) + abs(CAST(prev_month_sales * 100 AS HUGEINT))) // (2 * abs(CAST(prev_month_sales * 100 AS HUGEINT))))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(12, 2)) END AS growth_pct
FROM (SELECT year, month_num, month_name, count(*) AS num_sales, CAST(sum(price) AS DECIMAL(20, 2)) AS total_sales,
             lag(CAST(sum(price) AS DECIMAL(20, 2))) OVER (ORDER BY year, month_num) AS prev_month_sales
      FROM fact_t GROUP BY year, month_num, month_name)
ORDER BY year, month_num
