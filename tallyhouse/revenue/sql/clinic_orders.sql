-- Completed, invoiced clinic orders outside the test clinics, with their standing and share of the invoice.
WITH standing AS (
    SELECT o.*,
           (SELECT coalesce(list(sheet), []) FROM reference_sheets s WHERE s.clinic_id = o.clinic_id) AS listed_in,
           (SELECT coalesce(list(sheet), []) FROM reference_sheets s
            WHERE s.clinic_id = o.clinic_id AND start_date <= completed_at::DATE
              AND (end_date IS NULL OR completed_at::DATE < end_date)) AS covered_by,
           (SELECT sum(item_amount) FROM lab_orders i WHERE i.invoice_id = o.invoice_id) AS invoice_total
    FROM lab_orders o
    WHERE bill_type = 'cnsmt' AND barcode IS NOT NULL AND invoice_id IS NOT NULL AND completed_at IS NOT NULL
)
SELECT *, 'accrued_clinic' IN covered_by AND NOT 'delinquent_clinic' IN covered_by AS is_accrued,
       'sponsored_clinic' IN listed_in AS is_sponsored,
       coalesce(item_amount::DOUBLE / nullif(invoice_total, 0), 0) AS price_share
FROM standing
WHERE NOT 'test_clinic' IN listed_in
