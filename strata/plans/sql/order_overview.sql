-- Each figure of an order by its own subquery.
SELECT o.order_id,
       (SELECT min(customer_unique_id) FROM customers_raw c WHERE c.customer_id = o.customer_id) AS customer_unique_id,
       (SELECT min(customer_state) FROM customers_raw c WHERE c.customer_id = o.customer_id) AS customer_state,
       ['shipped', 'canceled', 'approved', 'invoiced', 'created', 'delivered', 'unavailable', 'processing'][o.order_status_id] AS order_status,
       o.order_purchase_timestamp,
       (SELECT count(*) FROM fact_order_items i WHERE i.order_id = o.order_id) AS items,
       (SELECT count(DISTINCT seller_id) FROM fact_order_items i WHERE i.order_id = o.order_id) AS sellers,
       (SELECT CAST(sum(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE)
        FROM fact_order_items i WHERE i.order_id = o.order_id) AS items_total,
       (SELECT count(*) FROM fact_payments p WHERE p.order_id = o.order_id) AS payments,
       coalesce((SELECT list_sort(list_distinct(list(
            ['boleto', 'not_defined', 'credit_card', 'voucher', 'debit_card'][payment_type_id]) FILTER (payment_type_id IS NOT NULL)))
        FROM fact_payments p WHERE p.order_id = o.order_id), []) AS payment_types,
       (SELECT CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) FROM fact_payments p WHERE p.order_id = o.order_id) AS paid_total,
       (SELECT count(*) FROM fact_reviews r WHERE r.order_id = o.order_id) AS reviews,
       (SELECT avg(review_score) FROM fact_reviews r WHERE r.order_id = o.order_id) AS mean_score
FROM fact_orders o
