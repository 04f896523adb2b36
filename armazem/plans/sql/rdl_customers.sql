WITH
-- @warehouse
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       CASE WHEN valid THEN '' ELSE 'Invalid state code; ' END AS rdl_validation_errors, valid AS rdl_is_valid,
       lat AS rdl_latitude, lng AS rdl_longitude,
       CASE WHEN matched THEN 'matched' ELSE 'not_found' END AS rdl_geocoding_status,
       CAST(CASE WHEN matched THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS rdl_geocoding_confidence,
       CAST(round(present / 3.0, 2) AS DECIMAL(3, 2)) AS rdl_address_completeness_score,
       CAST(CAST(4 * valid::INT + present + 3 * matched::INT AS DECIMAL(4, 0)) * 0.1 AS DECIMAL(3, 2))
           AS rdl_data_quality_score,
       'new' AS rdl_processing_status, TIMESTAMP '2020-01-01 00:00:00' AS rdl_load_timestamp,
       'olist' AS rdl_source_system
FROM rdl_customers
