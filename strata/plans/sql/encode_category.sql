-- encode_category: see the query of the same name in strata.plans.steps.
SELECT *, CAST(CASE payment_type WHEN 'boleto' THEN 1 WHEN 'not_defined' THEN 2 WHEN 'credit_card' THEN 3
       WHEN 'voucher' THEN 4 WHEN 'debit_card' THEN 5 END AS INTEGER) AS payment_type_id
FROM order_payments_raw
