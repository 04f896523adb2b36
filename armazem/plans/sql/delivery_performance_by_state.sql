WITH
-- @warehouse
SELECT c.customer_state, CAST(date_trunc('month', o.p_ts) AS DATE) AS purchase_month, count(*) AS orders,
       CAST(sum((epoch_us(o.d_ts) - epoch_us(o.p_ts)) // 1000000) AS DOUBLE) / count(*) / 86400 AS avg_days,
       count(*) FILTER (WHERE o.delay_days > 0) * 1.0 / count(*) AS late_share
FROM rdl_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.errors = '' AND o.order_status = 'delivered' AND o.p_ts IS NOT NULL AND o.d_ts IS NOT NULL
GROUP BY 1, 2
