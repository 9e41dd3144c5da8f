-- Cleaned and published tables restated as CTEs over the raw tables.
WITH
orders_coded AS (
    SELECT order_id, customer_id, order_purchase_timestamp, order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
           CAST(CASE order_status WHEN 'shipped' THEN 1 WHEN 'canceled' THEN 2 WHEN 'approved' THEN 3
                WHEN 'invoiced' THEN 4 WHEN 'created' THEN 5 WHEN 'delivered' THEN 6
                WHEN 'unavailable' THEN 7 WHEN 'processing' THEN 8 END AS INTEGER) AS order_status_id
    FROM orders_raw
),
orders_clean AS (
    SELECT order_id, customer_id, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
           order_delivered_customer_date, order_estimated_delivery_date, order_status_id
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY customer_id, order_purchase_timestamp,
               order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
               order_estimated_delivery_date, order_status_id) AS rn
        FROM orders_coded
        WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
          AND order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
          AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
          AND order_status_id IS NOT NULL
    ) t WHERE rn = 1
),
customers_clean AS (
    SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_unique_id
               ORDER BY customer_zip_code_prefix, customer_city, customer_state) AS rn
        FROM customers_raw
        WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL AND customer_zip_code_prefix IS NOT NULL
          AND customer_city IS NOT NULL AND customer_state IS NOT NULL
    ) t WHERE rn = 1
),
geolocation_clean AS (
    SELECT * FROM geolocation_raw
    WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND NOT isnan(geolocation_lat)
      AND geolocation_lng IS NOT NULL AND NOT isnan(geolocation_lng) AND geolocation_city IS NOT NULL
      AND geolocation_state IS NOT NULL
),
orders_items_clean AS (
    SELECT * FROM order_items_raw
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
      AND price IS NOT NULL AND NOT isnan(price) AND freight_value IS NOT NULL AND NOT isnan(freight_value)
      AND shipping_limit_date IS NOT NULL
),
payment_clean AS (
    SELECT order_id, payment_sequential, payment_installments, payment_value,
           CAST(CASE payment_type WHEN 'boleto' THEN 1 WHEN 'not_defined' THEN 2 WHEN 'credit_card' THEN 3
                WHEN 'voucher' THEN 4 WHEN 'debit_card' THEN 5 END AS INTEGER) AS payment_type_id
    FROM order_payments_raw
    WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL AND payment_type IS NOT NULL
      AND payment_installments IS NOT NULL AND payment_value IS NOT NULL AND NOT isnan(payment_value)
),
reviews_prepared AS (
    SELECT review_id, order_id, review_score,
           coalesce(review_comment_title, 'no comment') AS review_comment_title,
           coalesce(review_comment_message, 'no comment') AS review_comment_message,
           CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(review_creation_date, '%Y-%m-%d') END AS review_creation_date,
           CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(review_answer_timestamp, '%Y-%m-%d') END AS review_answer_timestamp
    FROM order_reviews_raw
    WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND review_score IS NOT NULL
),
order_reviews_clean AS (
    SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
           review_creation_date, review_answer_timestamp
    FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY order_id NULLS LAST, review_score NULLS LAST,
               review_comment_title NULLS LAST, review_comment_message NULLS LAST,
               review_creation_date NULLS LAST, review_answer_timestamp NULLS LAST) AS rn
        FROM reviews_prepared
    ) t WHERE rn = 1
),
products_clean AS (
    SELECT * FROM products_raw
    WHERE product_id IS NOT NULL AND product_category_name IS NOT NULL AND product_name_lenght IS NOT NULL
      AND product_description_lenght IS NOT NULL AND product_photos_qty IS NOT NULL
      AND product_weight_g IS NOT NULL AND product_length_cm IS NOT NULL AND product_height_cm IS NOT NULL
      AND product_width_cm IS NOT NULL
),
sellers_clean AS (
    SELECT * FROM sellers_raw
    WHERE seller_id IS NOT NULL AND seller_zip_code_prefix IS NOT NULL AND seller_city IS NOT NULL
      AND seller_state IS NOT NULL
),
dim_customers AS (SELECT * FROM customers_clean),
dim_products AS (
    SELECT p.product_id, p.product_category_name, t.product_category_name_english, p.product_weight_g,
           p.product_length_cm, p.product_height_cm, p.product_width_cm
    FROM products_clean p LEFT JOIN product_category_translation_raw t
      ON p.product_category_name = t.product_category_name
),
dim_sellers AS (SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers_clean),
dim_location AS (SELECT * FROM geolocation_clean),
fact_orders AS (
    SELECT order_id, customer_id, order_status_id, order_purchase_timestamp, order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
    FROM orders_clean
),
fact_order_items AS (
    SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
           price + freight_value AS total_item_value, shipping_limit_date
    FROM orders_items_clean
),
fact_payments AS (
    SELECT order_id, payment_sequential, payment_type_id, payment_installments, payment_value FROM payment_clean
),
fact_reviews AS (SELECT * FROM order_reviews_clean),
id_map AS (SELECT DISTINCT customer_id, customer_unique_id FROM customers_raw),
order_states AS (SELECT DISTINCT customer_id, customer_state FROM customers_raw WHERE customer_state IS NOT NULL),
product_categories AS (SELECT DISTINCT product_id, product_category_name_english AS category FROM dim_products),
lines AS (
    SELECT oi.*, o.customer_id, o.order_purchase_timestamp,
           CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
           CAST(o.order_purchase_timestamp AS DATE) AS day
    FROM fact_order_items oi JOIN fact_orders o ON oi.order_id = o.order_id
),
person_orders AS (SELECT o.*, m.customer_unique_id FROM fact_orders o JOIN id_map m ON o.customer_id = m.customer_id),
delivered AS (
    SELECT order_id, customer_id,
           date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0
               AS delivery_days
    FROM fact_orders WHERE order_status_id = 6
)
