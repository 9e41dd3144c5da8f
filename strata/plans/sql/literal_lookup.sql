-- literal_lookup: see the query of the same name in strata.plans.steps.
SELECT l.payment_type_id, l.payment_type, coalesce(c.payments, 0) AS payments
FROM (VALUES (1, 'boleto'), (2, 'not_defined'), (3, 'credit_card'), (4, 'voucher'), (5, 'debit_card'))
     AS l(payment_type_id, payment_type)
LEFT JOIN (SELECT payment_type, count(*) AS payments FROM order_payments_raw GROUP BY payment_type) c
     ON l.payment_type = c.payment_type
