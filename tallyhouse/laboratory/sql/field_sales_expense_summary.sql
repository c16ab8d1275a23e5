-- Expenses, volume and revenue of every field sales rep in every month.
WITH grid AS (
    SELECT rep, unnest(generate_series(DATE '2017-01-01', DATE '2019-04-01', INTERVAL 1 MONTH))::DATE AS report_month
    FROM (SELECT DISTINCT rep FROM reference_sheets
          WHERE sheet = 'staff' AND rep IS NOT NULL AND caption ILIKE '%clinical account%')
),
covered AS (
    SELECT t.rep, o.*
    FROM lab_orders o
    JOIN (SELECT DISTINCT clinic_id, rep FROM reference_sheets WHERE sheet = 'territory') t USING (clinic_id)
),
entries AS (SELECT rep, unnest(booked) AS entry FROM covered),
figures AS (
    SELECT g.*,
           (SELECT coalesce(sum(amount), 0) FROM reference_sheets e
            WHERE sheet = 'expense' AND e.rep = g.rep
              AND date_trunc('month', start_date) = report_month)::DECIMAL(28,2) AS expense,
           (SELECT count(*) FROM covered c
            WHERE c.rep = g.rep AND date_trunc('month', completed_at) = report_month) AS volume,
           (SELECT coalesce(sum(entry.revenue), 0) FROM entries e
            WHERE e.rep = g.rep AND date_trunc('month', entry.rec_date) = report_month)::DECIMAL(28,2) AS revenue
    FROM grid g
)
SELECT *, expense::DOUBLE / nullif(volume, 0) AS expense_per_order,
       revenue::DOUBLE / nullif(volume, 0) AS revenue_per_order,
       revenue::DOUBLE / nullif(expense, 0) AS revenue_to_expense
FROM figures
