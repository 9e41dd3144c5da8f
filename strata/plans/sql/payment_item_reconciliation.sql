-- payment_item_reconciliation: see the query of the same name in strata.plans.
, i AS (
    SELECT order_id, SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS t
    FROM fact_order_items GROUP BY order_id),
p AS (SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS t FROM fact_payments GROUP BY order_id)
SELECT coalesce(i.order_id, p.order_id) AS order_id, CAST(i.t AS DOUBLE) AS items_total,
       CAST(p.t AS DOUBLE) AS paid_total, CAST(p.t - i.t AS DOUBLE) AS difference
FROM i FULL OUTER JOIN p ON i.order_id = p.order_id
