-- Rates of the in-network segments with enough history.
-- uses: lookback_rates
SELECT * EXCLUDE (network, pool) FROM lookback_rates WHERE network = 'INN' AND pool = 'claim' AND match_level IS NOT NULL
