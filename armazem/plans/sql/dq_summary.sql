WITH
-- @warehouse
SELECT 'orders' AS table_name, count(*) AS total_records, count(*) FILTER (WHERE errors = '') AS valid_records,
       CAST(CAST((sign(CAST(count(*) FILTER (WHERE errors = '') * 10000 AS HUGEINT)) * sign(nullif(count(*), 0)) * ((2 * abs(CAST(count(*) FILTER (WHERE errors = '') * 10000 AS HUGEINT)) + abs(nullif(count(*), 0))) // (2 * abs(nullif(count(*), 0))))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(5, 2)) AS valid_percentage FROM rdl_orders
UNION ALL
SELECT 'customers', count(*), count(*) FILTER (WHERE valid),
       CAST(CAST((sign(CAST(count(*) FILTER (WHERE valid) * 10000 AS HUGEINT)) * sign(nullif(count(*), 0)) * ((2 * abs(CAST(count(*) FILTER (WHERE valid) * 10000 AS HUGEINT)) + abs(nullif(count(*), 0))) // (2 * abs(nullif(count(*), 0))))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(5, 2)) FROM rdl_customers
UNION ALL
SELECT 'products', count(*), count(*) FILTER (WHERE errors = ''),
       CAST(CAST((sign(CAST(count(*) FILTER (WHERE errors = '') * 10000 AS HUGEINT)) * sign(nullif(count(*), 0)) * ((2 * abs(CAST(count(*) FILTER (WHERE errors = '') * 10000 AS HUGEINT)) + abs(nullif(count(*), 0))) // (2 * abs(nullif(count(*), 0))))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(5, 2))
FROM rdl_products
