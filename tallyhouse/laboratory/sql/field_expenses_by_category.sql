-- Expenses per rep, month and category, with the title of field sales staff.
SELECT rep, date_trunc('month', start_date)::DATE AS report_month, caption AS category,
       (SELECT min(s.caption) FROM reference_sheets s
        WHERE s.sheet = 'staff' AND s.rep = e.rep
          AND contains(translate(s.caption, 'ACILNOTU', 'acilnotu'), 'clinical account')) AS job_title,
       count(*) AS expense_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS expense
FROM reference_sheets e
WHERE sheet = 'expense'
GROUP BY rep, report_month, category
