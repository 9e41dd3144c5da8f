-- payment_voucher_split: see the query of the same name in strata.plans.sales.
, voucher_paid AS (
    SELECT order_id,
           count(*) FILTER (WHERE payment_type_id = 4) AS voucher_payments,
           sum(CASE WHEN payment_type_id = 4 THEN CAST(payment_value AS DECIMAL(18,2)) END) AS voucher_value,
           sum(CASE WHEN payment_type_id <> 4 THEN CAST(payment_value AS DECIMAL(18,2)) END) AS other_value,
           sum(CAST(payment_value AS DECIMAL(18,2))) AS paid
    FROM fact_payments GROUP BY order_id
),
voucher_lines AS (
    SELECT order_id, sum(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS line_total
    FROM fact_order_items GROUP BY order_id
)
SELECT p.order_id, p.voucher_payments, CAST(p.voucher_value AS DOUBLE) AS voucher_value,
       CAST(coalesce(p.other_value, 0) AS DOUBLE) AS other_value, CAST(l.line_total AS DOUBLE) AS line_total,
       CAST(p.paid - l.line_total AS DOUBLE) AS gap
FROM voucher_paid p LEFT JOIN voucher_lines l ON p.order_id = l.order_id
WHERE p.voucher_payments > 0
