WITH
-- @warehouse
SELECT 'orders' AS entity, (SELECT count(*) FROM order_headers) AS source_count,
       (SELECT count(*) FROM rdl_orders WHERE errors = '') AS rdl_valid_count,
       (SELECT count(DISTINCT order_id) FROM fact) AS dw_count
UNION ALL
SELECT 'customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM rdl_customers WHERE valid),
       (SELECT count(*) FROM dim_customer)
