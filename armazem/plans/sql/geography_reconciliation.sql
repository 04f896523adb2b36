WITH
-- @warehouse
SELECT 'rdl' AS layer, count(*) AS total_rows, count(DISTINCT geolocation_zip_code_prefix) AS distinct_zips
FROM rdl_geolocation
UNION ALL
SELECT 'dw', count(*), count(DISTINCT zip_code_prefix) FROM dim_geography
