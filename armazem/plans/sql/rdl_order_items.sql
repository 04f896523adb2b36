WITH
-- @warehouse
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       CAST(price + freight_value AS DECIMAL(12, 2)) AS rdl_total_item_value,
       CASE WHEN abs(pct_cents) < 100000000 THEN CAST(CAST(pct_cents AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(8, 2)) END
           AS rdl_freight_percentage,
       CAST(NULL AS DECIMAL(10, 2)) AS rdl_item_profit_estimate, TRUE AS rdl_is_valid, '' AS rdl_validation_errors,
       'new' AS rdl_processing_status, TIMESTAMP '2020-01-01 00:00:00' AS rdl_load_timestamp,
       'olist' AS rdl_source_system
FROM rdl_order_items
