WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_lines),
held AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, pairs.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
       pairs.n * (SELECT count(DISTINCT order_id) FROM baskets)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b
