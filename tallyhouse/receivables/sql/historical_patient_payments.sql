-- Expected and actual payments on invoices for the patient's true share.
-- uses: order_payments
SELECT order_id, len([bound FOR bound IN [100, 350, 500, 1000] IF bound <= item_amount])::INTEGER AS amount_tier,
       (item_amount::DECIMAL(28,2) * CASE WHEN item_amount > 1000 THEN 0.37 WHEN item_amount > 500 THEN 0.48
                                          WHEN item_amount > 350 THEN 0.60 WHEN item_amount > 100 THEN 0.75
                                          ELSE 0.90 END)::DECIMAL(28,4) AS expected_payment,
       (sum(amount) FILTER (transaction_id = 'COMP_HONOR'))::DECIMAL(28,2) AS honor_comps,
       (sum(amount) FILTER (transaction_id = 'COMP_OPR'))::DECIMAL(28,2) AS opr_comps,
       (item_amount - coalesce(honor_comps, 0))::DECIMAL(28,2) AS net_of_honor,
       coalesce(sum(money_in), 0)::DECIMAL(28,2) AS paid,
       coalesce(sum(money_in) FILTER (paid_at < invoiced_at + INTERVAL 30 DAY), 0)::DECIMAL(28,2) AS paid_30,
       coalesce(sum(money_in) FILTER (paid_at < invoiced_at + INTERVAL 60 DAY), 0)::DECIMAL(28,2) AS paid_60,
       coalesce(sum(money_in) FILTER (paid_at < invoiced_at + INTERVAL 90 DAY), 0)::DECIMAL(28,2) AS paid_90
FROM order_payments
WHERE invoice_id IS NOT NULL AND patient_share = item_amount
GROUP BY order_id, item_amount
