WITH
-- @warehouse
, checks AS (
    SELECT 'orders' AS table_name, 'validation' AS check_type, count(*) AS total, count(*) FILTER (WHERE errors = '') AS valid FROM rdl_orders
    UNION ALL SELECT 'customers', 'validation', count(*), count(*) FILTER (WHERE valid) FROM rdl_customers
    UNION ALL SELECT 'products', 'validation', count(*), count(*) FILTER (WHERE errors = '') FROM rdl_products
    UNION ALL SELECT 'order_items', 'validation', count(*), count(*) FROM rdl_order_items
    UNION ALL SELECT 'payments', 'validation', count(*), count(*) FROM rdl_payments
    UNION ALL SELECT 'reviews', 'validation', count(*), count(*) FROM rdl_reviews
    UNION ALL SELECT 'sellers', 'validation', count(*), count(*) FROM rdl_sellers
    UNION ALL SELECT 'geolocation', 'validation', count(*), count(*) FROM rdl_geolocation
    UNION ALL SELECT 'customers', 'completeness', count(*), count(*) FILTER (WHERE customer_city IS NOT NULL
        AND customer_state IS NOT NULL AND customer_zip_code_prefix IS NOT NULL) FROM rdl_customers
    UNION ALL SELECT 'orders', 'accuracy', count(*), count(*) FILTER (WHERE d_ts IS NULL OR d_ts >= p_ts) FROM rdl_orders
    UNION ALL SELECT 'order_items', 'consistency', count(*),
        count(*) FILTER (WHERE order_id IN (SELECT order_id FROM rdl_orders)) FROM rdl_order_items),
scores AS (SELECT table_name, check_type, CAST(CAST((sign(CAST(valid AS HUGEINT) * 10000) * sign(total) * ((2 * abs(CAST(valid AS HUGEINT) * 10000) + abs(total)) // (2 * abs(total)))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(5, 2)) AS quality_score FROM checks WHERE total > 0)
SELECT check_type, count(*) AS checks, CAST(sum(quality_score) AS DOUBLE) / count(quality_score) AS avg_score
FROM scores GROUP BY check_type ORDER BY avg_score DESC, check_type
