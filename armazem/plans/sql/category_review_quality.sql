WITH
-- @warehouse
SELECT p.english AS category, count(*) AS pairs, CAST(sum(r.review_score) AS DOUBLE) / count(*) AS avg_score,
       count(*) FILTER (WHERE r.review_score <= 2) * 1.0 / count(*) AS low_share,
       count(*) FILTER (WHERE r.review_comment_message IS NOT NULL) * 1.0 / count(*) AS comment_share
FROM order_lines i JOIN rdl_products p ON p.product_id = i.product_id JOIN rdl_reviews r ON r.order_id = i.order_id
GROUP BY 1
