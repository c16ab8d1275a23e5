-- Claims that no remittance answers although their payer remits.
SELECT order_id, payer_id, claim_status, total_charges, (DATE '2019-04-15' - completed_at::DATE)::INTEGER AS days_open
FROM lab_orders o
WHERE bill_type = 'in' AND completed_at IS NOT NULL
  AND EXISTS (SELECT 1 FROM remittances r WHERE r.payer_id = o.payer_id)
  AND NOT EXISTS (SELECT 1 FROM remittances r WHERE r.order_id = o.order_id AND duplicate_of_batch_id IS NULL)
  AND NOT EXISTS (SELECT 1 FROM reference_sheets s WHERE sheet = 'test_clinic' AND s.clinic_id = o.clinic_id)
