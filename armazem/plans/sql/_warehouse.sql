-- Shared common table expressions: the reconciled layer and the star, derived
-- from the raw tables. File order is the scan order of each raw table.
geo_raw AS (
    SELECT *, row_number() OVER () AS _ord,
           CAST(CAST(geolocation_lat AS VARCHAR) AS DECIMAL(10, 8)) AS lat8,
           CAST(CAST(geolocation_lng AS VARCHAR) AS DECIMAL(11, 8)) AS lng8
    FROM geolocation
),
rdl_geolocation AS (
    SELECT geolocation_zip_code_prefix, lat8 AS geolocation_lat, lng8 AS geolocation_lng,
           arg_min(geolocation_city, _ord) AS geolocation_city, arg_min(geolocation_state, _ord) AS geolocation_state,
           min(_ord) AS _ord
    FROM geo_raw GROUP BY geolocation_zip_code_prefix, lat8, lng8
),
points AS (
    SELECT geolocation_zip_code_prefix AS zip, arg_min(geolocation_lat, _ord) AS lat,
           arg_min(geolocation_lng, _ord) AS lng, arg_min(geolocation_city, _ord) AS city,
           arg_min(geolocation_state, _ord) AS state
    FROM rdl_geolocation GROUP BY geolocation_zip_code_prefix
),
o_parsed AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp AS raw_pt,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS p_ts,
           CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(order_approved_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS a_ts,
           CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(order_delivered_carrier_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS c_ts,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(order_delivered_customer_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS d_ts,
           CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(order_estimated_delivery_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS e_ts
    FROM (SELECT DISTINCT * FROM order_headers)
),
rdl_orders AS (
    SELECT *,
           CASE WHEN customer_id IS NULL THEN 'Missing customer_id; ' ELSE '' END
           || CASE WHEN raw_pt IS NULL OR trim(raw_pt) = '' THEN 'Missing order_purchase_timestamp; ' ELSE '' END
           || CASE WHEN a_ts < p_ts THEN 'Invalid date sequence; ' ELSE '' END AS errors,
           CAST(floor((epoch_us(d_ts) - epoch_us(e_ts)) / 1000000 / 86400.0) AS INTEGER) AS delay_days,
           CAST(sign(epoch_us(a_ts) - epoch_us(p_ts)) * ((abs(epoch_us(a_ts) - epoch_us(p_ts)) // 1000000 + 1800) // 3600)
                AS INTEGER) AS approval_hours
    FROM o_parsed
),
rdl_customers AS (
    SELECT c.*, c.customer_state IN ('AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT',
                                     'PA', 'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP',
                                     'TO') IS TRUE AS valid,
           p.lat, p.lng, p.zip IS NOT NULL AS matched,
           (c.customer_city IS NOT NULL)::INT + (c.customer_state IS NOT NULL)::INT
               + (c.customer_zip_code_prefix IS NOT NULL)::INT AS present
    FROM customers c LEFT JOIN points p ON p.zip = c.customer_zip_code_prefix
),
translation AS (SELECT DISTINCT product_category_name, product_category_name_english FROM category_names),
rdl_products AS (
    SELECT p.*, coalesce(t.product_category_name_english, p.product_category_name) AS english,
           CASE WHEN product_weight_g < 0 OR product_weight_g > 10000 THEN 'Invalid product_weight_g; ' ELSE '' END
           || CASE WHEN product_length_cm < 0 OR product_length_cm > 10000 THEN 'Invalid product_length_cm; ' ELSE '' END
           || CASE WHEN product_height_cm < 0 OR product_height_cm > 10000 THEN 'Invalid product_height_cm; ' ELSE '' END
           || CASE WHEN product_width_cm < 0 OR product_width_cm > 10000 THEN 'Invalid product_width_cm; ' ELSE '' END
               AS errors,
           CAST(product_length_cm AS BIGINT) * product_height_cm * product_width_cm AS volume
    FROM products p LEFT JOIN translation t ON t.product_category_name = p.product_category_name
),
rdl_order_items AS (
    SELECT *,
           -- freight / price x 100 (a zero price read as 0.01), half away from zero, in exact integers
           CASE WHEN freight_value IS NOT NULL THEN
               sign(CAST(freight_value * 100 AS BIGINT)) * sign(CASE WHEN price = 0 THEN 1 ELSE CAST(price * 100 AS BIGINT) END)
               * ((2 * abs(CAST(freight_value * 100 AS HUGEINT)) * 10000
                   + abs(CASE WHEN price = 0 THEN 1 ELSE CAST(price * 100 AS BIGINT) END))
                  // (2 * abs(CASE WHEN price = 0 THEN 1 ELSE CAST(price * 100 AS BIGINT) END))) END AS pct_cents
    FROM order_lines
),
rdl_payments AS (
    SELECT *, sum(payment_value) OVER (PARTITION BY order_id) AS total_paid,
           count(DISTINCT payment_type) OVER (PARTITION BY order_id) AS methods,
           count(*) OVER (PARTITION BY order_id) AS n_payments
    FROM (SELECT DISTINCT * FROM order_payments)
),
reviews_raw AS (SELECT *, row_number() OVER () AS _ord FROM order_reviews),
rdl_reviews AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY _ord) AS _rn FROM reviews_raw) WHERE _rn = 1
),
seller_pairs AS (SELECT seller_id, order_id, sum(price) AS revenue FROM order_lines GROUP BY seller_id, order_id),
rdl_sellers AS (
    SELECT s.*, p.lat, p.lng, p.zip IS NOT NULL AS matched,
           coalesce(m.n_orders, 0) AS total_orders, coalesce(m.revenue, 0) AS total_revenue, r.avg_rating
    FROM sellers s LEFT JOIN points p ON p.zip = s.seller_zip_code_prefix
    LEFT JOIN (SELECT seller_id, count(*) AS n_orders, sum(revenue) AS revenue FROM seller_pairs GROUP BY seller_id) m
        ON m.seller_id = s.seller_id
    LEFT JOIN (SELECT sp.seller_id, CAST(CAST((sign(CAST(sum(rv.review_score) * 100 AS HUGEINT)) * sign(count(*)) * ((2 * abs(CAST(sum(rv.review_score) * 100 AS HUGEINT)) + abs(count(*))) // (2 * abs(count(*))))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(3, 2)) AS avg_rating
               FROM seller_pairs sp JOIN rdl_reviews rv ON rv.order_id = sp.order_id GROUP BY sp.seller_id) r
        ON r.seller_id = s.seller_id
),
dim_geography AS (
    SELECT CAST(zip AS VARCHAR) AS zip_code_prefix, city, state, lat AS latitude, lng AS longitude FROM points
),
dim_customer AS (
    SELECT c.customer_id, c.customer_city, c.customer_state, CAST(c.customer_zip_code_prefix AS VARCHAR) AS zip_text,
           c.lat, c.lng, g.zip_code_prefix IS NOT NULL AS linked
    FROM rdl_customers c LEFT JOIN dim_geography g ON g.zip_code_prefix = CAST(c.customer_zip_code_prefix AS VARCHAR)
    WHERE c.valid
),
dim_product AS (SELECT * FROM rdl_products WHERE errors = ''),
dim_seller AS (
    SELECT s.seller_id, s.seller_city, s.seller_state, s.lat, s.lng, g.zip_code_prefix IS NOT NULL AS linked
    FROM rdl_sellers s LEFT JOIN dim_geography g ON g.zip_code_prefix = CAST(s.seller_zip_code_prefix AS VARCHAR)
),
dim_time AS (
    SELECT full_date, (isodow(full_date) - 1)::INT AS day_of_week, dayname(full_date) AS day_name,
           day(full_date)::INT AS day_of_month, month(full_date)::INT AS month_num, monthname(full_date) AS month_name,
           quarter(full_date)::INT AS quarter, year(full_date)::INT AS year, isodow(full_date) >= 6 AS is_weekend,
           CASE WHEN month(full_date) IN (12, 1, 2) THEN 'Verão' WHEN month(full_date) IN (3, 4, 5) THEN 'Outono'
                WHEN month(full_date) IN (6, 7, 8) THEN 'Inverno' ELSE 'Primavera' END AS season_brazil
    FROM (SELECT DISTINCT CAST(p_ts AS DATE) AS full_date FROM rdl_orders WHERE p_ts IS NOT NULL)
),
dim_payment AS (SELECT DISTINCT payment_type, payment_installments FROM rdl_payments WHERE payment_type IS NOT NULL),
fact AS (
    SELECT o.order_id, i.order_item_id, p.payment_sequential, r.review_id, o.customer_id, i.product_id, i.seller_id,
           CAST(o.p_ts AS DATE) AS purchase_date, p.payment_type, p.payment_installments, i.price, i.freight_value,
           p.payment_value, r.review_score, i.pct_cents,
           dc.customer_state, dc.customer_city, ds.seller_state, dp.english AS category,
           NOT coalesce(dc.customer_state = ds.seller_state, FALSE) AS is_cross_state_sale,
           round(2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin((radians(ds.lat::DOUBLE) - radians(dc.lat::DOUBLE)) / 2), 2)
               + cos(radians(dc.lat::DOUBLE)) * cos(radians(ds.lat::DOUBLE))
                 * pow(sin((radians(ds.lng::DOUBLE) - radians(dc.lng::DOUBLE)) / 2), 2)))), 2) AS distance
    FROM rdl_orders o
    JOIN rdl_order_items i ON i.order_id = o.order_id
    JOIN rdl_payments p ON p.order_id = o.order_id
    LEFT JOIN rdl_reviews r ON r.order_id = o.order_id
    JOIN dim_customer dc ON dc.customer_id = o.customer_id
    JOIN dim_product dp ON dp.product_id = i.product_id
    JOIN dim_seller ds ON ds.seller_id = i.seller_id
    JOIN dim_time t ON t.full_date = CAST(o.p_ts AS DATE)
    JOIN dim_payment dpay ON dpay.payment_type = p.payment_type
                         AND dpay.payment_installments IS NOT DISTINCT FROM p.payment_installments
    WHERE o.errors = '' AND o.order_status = 'delivered'
),
fact_t AS (
    SELECT f.*, t.year, t.quarter, t.month_num, t.month_name, t.season_brazil, t.is_weekend,
           CASE WHEN pct_cents > 99999 THEN 99999 ELSE pct_cents END AS capped_cents
    FROM fact f JOIN dim_time t ON t.full_date = f.purchase_date
),
