WITH
-- @warehouse
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, lat AS rdl_latitude, lng AS rdl_longitude,
       CASE WHEN matched THEN 'matched' ELSE 'not_found' END AS rdl_geocoding_status,
       CAST(CASE WHEN matched THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS rdl_geocoding_confidence,
       CAST(total_orders AS INTEGER) AS rdl_total_orders, CAST(total_revenue AS DECIMAL(12, 2)) AS rdl_total_revenue,
       CAST(avg_rating AS DECIMAL(3, 2)) AS rdl_avg_rating, 'active' AS rdl_active_status, TRUE AS rdl_is_valid,
       '' AS rdl_validation_errors, 'new' AS rdl_processing_status,
       TIMESTAMP '2020-01-01 00:00:00' AS rdl_load_timestamp, 'olist' AS rdl_source_system
FROM rdl_sellers
