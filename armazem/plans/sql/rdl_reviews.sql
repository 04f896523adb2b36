WITH
-- @warehouse
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date,
       review_answer_timestamp, review_comment_message IS NOT NULL AS rdl_has_comment,
       CAST(coalesce(length(review_comment_message), 0) AS INTEGER) AS rdl_comment_length,
       CAST(sign(epoch_us(review_answer_timestamp) - epoch_us(review_creation_date))
            * ((abs(epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) // 1000000 + 1800) // 3600)
            AS INTEGER) AS rdl_response_time_hours,
       CAST(NULL AS DECIMAL(3, 2)) AS rdl_sentiment_score, CAST(NULL AS VARCHAR) AS rdl_review_category,
       TRUE AS rdl_is_valid, '' AS rdl_validation_errors, 'new' AS rdl_processing_status,
       TIMESTAMP '2020-01-01 00:00:00' AS rdl_load_timestamp, 'olist' AS rdl_source_system
FROM rdl_reviews
