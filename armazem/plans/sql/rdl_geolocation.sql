WITH
-- @warehouse
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state,
       TRUE AS rdl_is_primary, CAST(1 AS DECIMAL(3, 2)) AS rdl_confidence_score,
       CASE WHEN geolocation_state IN ('SP', 'RJ', 'MG', 'ES') THEN 'Sudeste'
            WHEN geolocation_state IN ('PR', 'SC', 'RS') THEN 'Sul'
            WHEN geolocation_state IN ('BA', 'PE', 'CE', 'PB', 'RN', 'SE', 'AL', 'MA', 'PI') THEN 'Nordeste'
            WHEN geolocation_state IN ('GO', 'MT', 'MS', 'DF') THEN 'Centro-Oeste'
            WHEN geolocation_state IN ('AC', 'AP', 'AM', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
            ELSE 'Unknown' END AS rdl_region,
       TIMESTAMP '2020-01-01 00:00:00' AS rdl_load_timestamp
FROM rdl_geolocation
