WITH
-- @warehouse
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
       CAST(total_paid AS DECIMAL(12, 2)) AS rdl_total_order_value, CAST(methods AS INTEGER) AS rdl_payment_method_count,
       n_payments > 1 AS rdl_is_multi_payment, TRUE AS rdl_is_valid, '' AS rdl_validation_errors,
       'new' AS rdl_processing_status, TIMESTAMP '2020-01-01 00:00:00' AS rdl_load_timestamp,
       'olist' AS rdl_source_system
FROM rdl_payments
