WITH
-- @warehouse
SELECT order_id, order_item_id, payment_sequential, review_id, customer_id, product_id, seller_id, purchase_date,
       price, freight_value, payment_value, review_score,
       CASE WHEN abs(pct_cents) < 100000000 THEN CAST(CAST(pct_cents AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(8, 2)) END
           AS freight_percentage
FROM fact
