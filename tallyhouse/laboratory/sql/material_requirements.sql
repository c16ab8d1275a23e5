-- Material needs under three volume scenarios.
WITH open_orders AS (SELECT product FROM lab_orders WHERE order_status <> 'canceled'),
planned AS (
    SELECT *, unnest(['a', 'b', 'c']) AS scenario,
           unnest([
               (SELECT count(*)::DOUBLE FROM open_orders),
               (SELECT coalesce(sum(if(product IN ('carrier', 'prenatal'), 1.25, 1)), 0)::DOUBLE FROM open_orders),
               (SELECT coalesce(sum(CASE product WHEN 'carrier' THEN 0.5 WHEN 'exome' THEN 2 ELSE 1 END), 0)::DOUBLE
                FROM open_orders)
           ]) AS volume
    FROM (SELECT DISTINCT caption AS item, material AS m FROM reference_sheets WHERE sheet = 'material')
)
SELECT scenario, item, volume,
       sum(m.usage_per_batch * (m.batch_size - m.controls) * m.yield_rate * volume) AS requirement
FROM planned
GROUP BY scenario, item, volume
