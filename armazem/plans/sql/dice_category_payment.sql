WITH
-- @warehouse
, top AS (
    SELECT english AS category FROM dim_product WHERE english IS NOT NULL GROUP BY english
    ORDER BY count(*) DESC, english LIMIT 3)
SELECT category, payment_type, quarter, year, count(*) AS num_sales, CAST(sum(price) AS DECIMAL(20, 2)) AS total,
       CAST(CAST((sign(CAST(sum(price) * 100 AS HUGEINT)) * sign(count(*)) * ((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + abs(count(*))) // (2 * abs(count(*))))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(12, 2)) AS avg_price
FROM fact_t WHERE category IN (SELECT category FROM top) AND payment_type IN ('credit_card', 'boleto')
     AND year IN (2017, 2018)
GROUP BY category, payment_type, quarter, year ORDER BY category, year, quarter, payment_type
