WITH
-- @warehouse
SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS orders, min(o.p_ts) AS first_purchase,
       max(o.p_ts) AS last_purchase, CAST(coalesce(sum(v.value), 0) AS DECIMAL(20, 2)) AS items_value,
       count(DISTINCT o.order_id) > 1 AS is_repeat
FROM rdl_orders o JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN (SELECT order_id, sum(price) AS value FROM order_lines GROUP BY order_id) v ON v.order_id = o.order_id
WHERE o.errors = '' AND o.p_ts IS NOT NULL GROUP BY c.customer_unique_id
