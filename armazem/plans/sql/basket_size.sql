WITH
-- @warehouse
SELECT basket, count(*) AS num_orders, CAST(sum(value) AS DOUBLE) / count(*) AS avg_order_value,
       avg(mean_price) AS avg_price
FROM (SELECT order_id, CASE WHEN count(DISTINCT product_id) = 1 THEN '1 prodotto'
                            WHEN count(DISTINCT product_id) <= 3 THEN '2-3 prodotti'
                            WHEN count(DISTINCT product_id) <= 5 THEN '4-5 prodotti' ELSE '6+ prodotti' END AS basket,
             sum(price) AS value, CAST(sum(price) AS DOUBLE) / count(*) AS mean_price
      FROM fact_t GROUP BY order_id)
GROUP BY basket ORDER BY num_orders DESC, basket
