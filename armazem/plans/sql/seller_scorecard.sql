WITH
-- @warehouse
, delivered AS (
    SELECT order_id, delay_days > 0 AS late FROM rdl_orders
    WHERE errors = '' AND order_status = 'delivered' AND p_ts IS NOT NULL AND d_ts IS NOT NULL),
pairs AS (
    SELECT i.seller_id, i.order_id, sum(i.price) AS revenue, bool_or(d.late) AS late
    FROM order_lines i JOIN delivered d ON d.order_id = i.order_id GROUP BY i.seller_id, i.order_id)
SELECT s.seller_id, s.seller_state, count(*) AS delivered_orders, CAST(sum(p.revenue) AS DECIMAL(20, 2)) AS revenue,
       count(*) FILTER (WHERE p.late) AS late_orders, count(*) FILTER (WHERE p.late) * 1.0 / count(*) AS late_share,
       max(r.avg_review) AS avg_review
FROM sellers s JOIN pairs p ON p.seller_id = s.seller_id
LEFT JOIN (SELECT p2.seller_id, CAST(sum(rv.review_score) AS DOUBLE) / count(rv.review_score) AS avg_review
           FROM pairs p2 JOIN rdl_reviews rv ON rv.order_id = p2.order_id GROUP BY p2.seller_id) r
    ON r.seller_id = s.seller_id
GROUP BY s.seller_id, s.seller_state
