WITH -- @warehouse
,
bought AS (
    SELECT c.*, o.order_id, o.p_ts,
           lag(c.customer_zip_code_prefix) OVER (PARTITION BY customer_unique_id ORDER BY p_ts, order_id) AS zip_before
    FROM rdl_orders o JOIN customers c USING (customer_id) WHERE o.errors = '' AND o.p_ts IS NOT NULL
),
numbered AS (
    SELECT *, sum((zip_before IS DISTINCT FROM customer_zip_code_prefix)::INT)
                  OVER (PARTITION BY customer_unique_id ORDER BY p_ts, order_id)::INT AS period
    FROM bought
),
periods AS (
    SELECT customer_unique_id, period, first(customer_zip_code_prefix ORDER BY p_ts, order_id) AS customer_zip_code_prefix,
           first(customer_city ORDER BY p_ts, order_id) AS customer_city, first(customer_state ORDER BY p_ts, order_id) AS customer_state,
           min(p_ts) AS valid_from, count(*) AS orders
    FROM numbered GROUP BY customer_unique_id, period
)
SELECT customer_unique_id, period, customer_zip_code_prefix, customer_city, customer_state, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current, orders
FROM periods WINDOW w AS (PARTITION BY customer_unique_id ORDER BY period)
