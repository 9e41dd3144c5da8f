-- order_payment_sequence_check: see the query of the same name in strata.plans.quality.
, payment_rows AS (
    SELECT DISTINCT * FROM order_payments_raw WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
),
payment_numbers AS (
    SELECT order_id, payment_sequential, count(*) AS variants FROM payment_rows GROUP BY order_id, payment_sequential
),
payment_orders AS (
    SELECT order_id, CAST(sum(variants) AS BIGINT) AS payments, count(*) AS sequences,
           min(payment_sequential) AS first_sequence, max(payment_sequential) AS last_sequence,
           max(variants) AS most_variants
    FROM payment_numbers GROUP BY order_id
)
SELECT order_id, payments, sequences, first_sequence, last_sequence,
       (first_sequence <> 1 OR last_sequence <> sequences) AS has_gap, most_variants > 1 AS has_conflict
FROM payment_orders
WHERE first_sequence <> 1 OR last_sequence <> sequences OR most_variants > 1
