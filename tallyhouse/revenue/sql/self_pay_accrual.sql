-- 95 percent of each completed self-pay invoice.
SELECT order_id, completed_at::DATE AS completed_date, clinic_id, item_amount AS invoice_amount,
       (0.95 * coalesce(item_amount, 0)::DECIMAL(28,2))::DECIMAL(28,4) AS accrual
FROM lab_orders o
WHERE bill_type = 'cc' AND completed_at IS NOT NULL AND invoice_id IS NOT NULL AND clinic_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM reference_sheets s WHERE sheet = 'test_clinic' AND s.clinic_id = o.clinic_id)
