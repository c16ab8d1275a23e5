-- Completed orders by how often the outside laboratory billed them.
WITH used AS (
    SELECT product, date_trunc('month', completed_at)::DATE AS completed_month,
           coalesce([bill FOR bill IN vendor_bills IF bill.bill_number IS NOT NULL], []) AS bills
    FROM lab_orders WHERE completed_at IS NOT NULL
)
SELECT product, completed_month, count(*) AS order_count,
       count(*) FILTER (len(bills) > 0) AS invoiced,
       count(*) FILTER (len(bills) = 0) AS uninvoiced,
       count(*) FILTER (len(bills) > 1) AS billed_again,
       list_unique(flatten(list([bill.bill_number FOR bill IN bills])))::BIGINT AS bill_count,
       max(list_max([bill.billed_on FOR bill IN bills])) AS last_billed_on
FROM used
GROUP BY product, completed_month
