WITH
-- @warehouse
SELECT dp.product_category_name, dp.english AS product_category_name_english, count(*) AS total_sales,
       CAST(sum(f.price) AS DECIMAL(20, 2)) AS total_revenue,
       CAST(sum(f.review_score) AS DOUBLE) / count(f.review_score) AS avg_rating
FROM fact f JOIN dim_product dp ON dp.product_id = f.product_id
GROUP BY dp.product_category_name, dp.english
