WITH
-- @warehouse
SELECT * FROM (
    SELECT seller_state AS state, seller_id, count(*) AS num_sales, CAST(sum(price) AS DECIMAL(20, 2)) AS total_sales,
           CAST(sum(review_score) AS DOUBLE) / count(review_score) AS avg_rating,
           CAST(rank() OVER (PARTITION BY seller_state ORDER BY sum(price) DESC) AS INTEGER) AS rank_in_state
    FROM fact_t WHERE seller_state IN ('SP', 'RJ', 'MG') GROUP BY seller_state, seller_id)
ORDER BY state, rank_in_state, seller_id LIMIT 15
