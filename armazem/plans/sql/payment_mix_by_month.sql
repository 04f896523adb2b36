WITH
-- @warehouse
SELECT CAST(date_trunc('month', o.p_ts) AS DATE) AS purchase_month, p.payment_type, count(*) AS payments,
       CAST(sum(p.payment_value) AS DECIMAL(20, 2)) AS amount,
       CAST(sum(p.payment_installments) AS DOUBLE) / count(p.payment_installments) AS avg_installments,
       count(DISTINCT p.order_id) AS orders
FROM rdl_payments p JOIN rdl_orders o ON o.order_id = p.order_id WHERE o.p_ts IS NOT NULL GROUP BY 1, 2
