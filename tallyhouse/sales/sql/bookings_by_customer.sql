-- Allocated bookings per quarter, selling customer, original SKU and end customer.
-- uses: bookings_end_customer_allocation, fulfilment_bookings
SELECT a.quarter_label, customer_code, original_sku, end_customer, count(DISTINCT transaction_id) AS shipments,
       coalesce(sum(a.quantity), 0) AS quantity, coalesce(sum(a.unit_count), 0) AS unit_count,
       coalesce(sum(a.booked_amount), 0) AS booked_amount, count(*) - count(a.booked_amount) AS unvalued_lines
FROM bookings_end_customer_allocation a JOIN fulfilment_bookings USING (erp_line_id) JOIN erp_lines USING (erp_line_id)
GROUP BY ALL
