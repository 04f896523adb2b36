WITH
-- @warehouse
SELECT CAST(date_trunc('month', p_ts) AS DATE) AS purchase_month, count(*) AS orders,
       CAST(sum((epoch_us(a_ts) - epoch_us(p_ts)) // 1000000) AS DOUBLE) / count(a_ts) / 3600 AS avg_approval_hours,
       CAST(sum((epoch_us(c_ts) - epoch_us(p_ts)) // 1000000) AS DOUBLE) / count(c_ts) / 86400 AS avg_carrier_days,
       CAST(sum((epoch_us(d_ts) - epoch_us(p_ts)) // 1000000) AS DOUBLE) / count(d_ts) / 86400 AS avg_delivery_days
FROM rdl_orders WHERE p_ts IS NOT NULL GROUP BY 1
