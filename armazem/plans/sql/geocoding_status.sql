WITH
-- @warehouse
SELECT 'customers' AS entity, CASE WHEN matched THEN 'matched' ELSE 'not_found' END AS geocoding_status,
       count(*) AS record_count FROM rdl_customers GROUP BY 2
UNION ALL
SELECT 'sellers', CASE WHEN matched THEN 'matched' ELSE 'not_found' END, count(*) FROM rdl_sellers GROUP BY 2
