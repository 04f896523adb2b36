WITH
-- @warehouse
SELECT CASE WHEN is_cross_state_sale THEN 'Interstate' ELSE 'Local' END AS sale_type, count(*) AS num_sales,
       CAST(CAST((sign(CAST(sum(freight_value) * 100 AS HUGEINT)) * sign(count(freight_value)) * ((2 * abs(CAST(sum(freight_value) * 100 AS HUGEINT)) + abs(count(freight_value))) // (2 * abs(count(freight_value))))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(12, 2)) AS avg_freight,
       CAST(CAST((sign(CAST(sum(capped_cents) AS HUGEINT)) * sign(count(capped_cents)) * ((2 * abs(CAST(sum(capped_cents) AS HUGEINT)) + abs(count(capped_cents))) // (2 * abs(count(capped_cents))))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(12, 2)) AS avg_freight_percentage,
       CAST(sum(price) AS DECIMAL(20, 2)) AS total_revenue
FROM fact_t GROUP BY 1 ORDER BY num_sales DESC, sale_type
