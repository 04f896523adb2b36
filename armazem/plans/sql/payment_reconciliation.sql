WITH cost AS (SELECT order_id, sum(price + coalesce(freight_value, 0)) AS v FROM order_lines GROUP BY order_id),
paid AS (
    SELECT order_id, sum(payment_value) AS v
    FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments) GROUP BY order_id
),
ids AS (SELECT order_id FROM order_headers UNION SELECT order_id FROM cost UNION SELECT order_id FROM paid)
SELECT order_id, order_id IN (SELECT order_id FROM order_headers) AS in_orders,
       coalesce(cost.v, 0)::DECIMAL(20, 2) AS items_value, coalesce(paid.v, 0)::DECIMAL(20, 2) AS paid_value,
       (coalesce(paid.v, 0) - coalesce(cost.v, 0))::DECIMAL(20, 2) AS difference,
       CASE WHEN cost.v IS NULL THEN 'no items' WHEN paid.v IS NULL THEN 'unpaid' WHEN paid.v = cost.v THEN 'balanced'
            WHEN paid.v > cost.v THEN 'overpaid' ELSE 'underpaid' END AS status
FROM ids LEFT JOIN cost USING (order_id) LEFT JOIN paid USING (order_id)
