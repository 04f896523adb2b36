WITH
-- @warehouse
SELECT category, month_name, count(*) AS num_sales, CAST(sum(price) AS DECIMAL(20, 2)) AS total_revenue,
       CAST(sum(review_score) AS DOUBLE) / count(review_score) AS avg_rating
FROM fact_t WHERE year = 2017 AND season_brazil = 'Verão' AND category IS NOT NULL
GROUP BY category, month_num, month_name ORDER BY total_revenue DESC, category, month_num
