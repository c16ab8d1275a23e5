-- Each month's average net invoice over the mean of its lookback months.
-- uses: completed_claims
WITH months AS (
    SELECT network, pool, product, completed_month,
           avg(coalesce(item_amount, 0) - (
               SELECT coalesce(sum(amount), 0) FROM payments p WHERE p.invoice_id = c.invoice_id AND pay_method = 'comp'
           )) AS avg_net
    FROM completed_claims c WHERE product IS NOT NULL AND invoice_id IS NOT NULL
    GROUP BY network, pool, product, completed_month
)
SELECT m.*, count(e.avg_net)::INTEGER AS lookback_months, avg(e.avg_net) AS lookback_avg,
       m.avg_net / nullif(avg(e.avg_net), 0) AS flux_factor
FROM months m
LEFT JOIN months e
  ON e.network = m.network AND e.pool = m.pool AND e.product = m.product
 AND date_diff('month', e.completed_month, m.completed_month) BETWEEN 3 AND if(m.network = 'INN', 8, 5)
GROUP BY m.network, m.pool, m.product, m.completed_month, m.avg_net
