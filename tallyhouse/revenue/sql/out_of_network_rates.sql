-- Rates of all out-of-network segments.
-- uses: lookback_rates
SELECT * EXCLUDE (network, pool) FROM lookback_rates WHERE network = 'OON' AND pool = 'claim'
