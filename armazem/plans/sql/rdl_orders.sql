WITH
-- @warehouse
SELECT order_id, customer_id, order_status, p_ts AS order_purchase_timestamp, a_ts AS order_approved_at,
       c_ts AS order_delivered_carrier_date, d_ts AS order_delivered_customer_date, e_ts AS order_estimated_delivery_date,
       errors AS rdl_validation_errors, errors = '' AS rdl_is_valid, delay_days AS rdl_delivery_delay_days,
       approval_hours AS rdl_approval_delay_hours, 'new' AS rdl_processing_status,
       TIMESTAMP '2020-01-01 00:00:00' AS rdl_load_timestamp, 'olist' AS rdl_source_system
FROM rdl_orders
