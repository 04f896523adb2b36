WITH
-- @warehouse
SELECT 'customers' AS entity, count(*) FILTER (WHERE linked) AS linked,
       CAST(CAST((sign(CAST(count(*) FILTER (WHERE linked) * 10000 AS HUGEINT)) * sign(nullif(count(*), 0)) * ((2 * abs(CAST(count(*) FILTER (WHERE linked) * 10000 AS HUGEINT)) + abs(nullif(count(*), 0))) // (2 * abs(nullif(count(*), 0))))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(5, 2)) AS percentage
FROM dim_customer
UNION ALL
SELECT 'sellers', count(*) FILTER (WHERE linked),
       CAST(CAST((sign(CAST(count(*) FILTER (WHERE linked) * 10000 AS HUGEINT)) * sign(nullif(count(*), 0)) * ((2 * abs(CAST(count(*) FILTER (WHERE linked) * 10000 AS HUGEINT)) + abs(nullif(count(*), 0))) // (2 * abs(nullif(count(*), 0))))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(5, 2)) FROM dim_seller
