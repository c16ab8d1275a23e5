-- The expected payment of insured patients who pay cash.
-- uses: lookback_rates
SELECT network, completed_month, product, panel, payer_id, match_level,
       CASE WHEN network = 'INN' THEN avg_payment WHEN match_level IS NULL THEN 0
            ELSE least(avg_payment, 349) END AS avg_payment
FROM lookback_rates WHERE pool = 'cash'
