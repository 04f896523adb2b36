WITH
-- @warehouse
SELECT product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm, english AS rdl_category_english,
       errors AS rdl_validation_errors, errors = '' AS rdl_is_valid, volume AS rdl_volume_cm3,
       CASE WHEN product_weight_g > 0 AND product_weight_g <= 500 THEN 'Light'
            WHEN product_weight_g > 500 AND product_weight_g <= 2000 THEN 'Medium'
            WHEN product_weight_g > 2000 AND product_weight_g <= 5000 THEN 'Heavy'
            WHEN product_weight_g > 5000 THEN 'Very Heavy' END AS rdl_weight_category,
       CASE WHEN volume > 0 AND volume <= 1000 THEN 'Small' WHEN volume > 1000 AND volume <= 8000 THEN 'Medium'
            WHEN volume > 8000 THEN 'Large' END AS rdl_size_category,
       CASE WHEN product_description_lenght > 0 AND product_description_lenght <= 100 THEN 'Short'
            WHEN product_description_lenght > 100 AND product_description_lenght <= 500 THEN 'Medium'
            WHEN product_description_lenght > 500 THEN 'Long' END AS rdl_description_quality,
       (product_weight_g IS NOT NULL AND product_length_cm IS NOT NULL AND product_height_cm IS NOT NULL
        AND product_width_cm IS NOT NULL) AS rdl_has_complete_dimensions,
       coalesce(product_photos_qty > 0, FALSE) AS rdl_has_photos,
       'new' AS rdl_processing_status, TIMESTAMP '2020-01-01 00:00:00' AS rdl_load_timestamp,
       'olist' AS rdl_source_system
FROM rdl_products
