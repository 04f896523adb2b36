WITH
-- @warehouse
SELECT CASE WHEN o.delay_days IS NULL THEN 'not delivered' WHEN o.delay_days < 0 THEN 'early'
            WHEN o.delay_days = 0 THEN 'on time' WHEN o.delay_days <= 7 THEN 'late 1-7' ELSE 'late 8+' END AS delay_bucket,
       count(*) AS reviews, CAST(sum(r.review_score) AS DOUBLE) / count(r.review_score) AS avg_score,
       count(*) FILTER (WHERE r.review_score <= 2) * 1.0 / count(*) AS low_share
FROM rdl_reviews r JOIN rdl_orders o ON o.order_id = r.order_id GROUP BY 1
