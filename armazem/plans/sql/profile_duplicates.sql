WITH
-- @warehouse
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state,
       dup_count
FROM (SELECT g.*, count(*) OVER (PARTITION BY geolocation_zip_code_prefix, lat8, lng8) AS dup_count FROM geo_raw g)
WHERE dup_count > 1
