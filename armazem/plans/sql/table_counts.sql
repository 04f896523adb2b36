WITH
-- @warehouse
, counts AS (
    SELECT 'rdl' AS layer, 'orders' AS table_name, (SELECT count(*) FROM rdl_orders) AS record_count
    UNION ALL SELECT 'rdl', 'customers', (SELECT count(*) FROM rdl_customers)
    UNION ALL SELECT 'rdl', 'products', (SELECT count(*) FROM rdl_products)
    UNION ALL SELECT 'rdl', 'order_items', (SELECT count(*) FROM rdl_order_items)
    UNION ALL SELECT 'rdl', 'payments', (SELECT count(*) FROM rdl_payments)
    UNION ALL SELECT 'rdl', 'reviews', (SELECT count(*) FROM rdl_reviews)
    UNION ALL SELECT 'rdl', 'sellers', (SELECT count(*) FROM rdl_sellers)
    UNION ALL SELECT 'rdl', 'geolocation', (SELECT count(*) FROM rdl_geolocation)
    UNION ALL SELECT 'dw', 'dim_geography', (SELECT count(*) FROM dim_geography)
    UNION ALL SELECT 'dw', 'dim_customer', (SELECT count(*) FROM dim_customer)
    UNION ALL SELECT 'dw', 'dim_product', (SELECT count(*) FROM dim_product)
    UNION ALL SELECT 'dw', 'dim_seller', (SELECT count(*) FROM dim_seller)
    UNION ALL SELECT 'dw', 'dim_time', (SELECT count(*) FROM dim_time)
    UNION ALL SELECT 'dw', 'dim_payment', (SELECT count(*) FROM dim_payment)
    UNION ALL SELECT 'dw', 'fact_sales', (SELECT count(*) FROM fact))
SELECT layer, table_name, record_count FROM counts
UNION ALL
SELECT layer, NULL, CAST(sum(record_count) AS BIGINT) FROM counts GROUP BY layer
