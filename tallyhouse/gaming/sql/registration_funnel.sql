-- Sign-ups and first deposits per site and local month.
-- uses: real_players
WITH steps AS (
    SELECT *, true AS is_signup, signup_day AS happened_on FROM real_players
    UNION ALL
    SELECT *, false, first_deposit_day FROM real_players WHERE first_deposit_at IS NOT NULL
)
SELECT site, date_trunc('month', happened_on)::DATE AS report_month,
       count(*) FILTER (is_signup) AS registrations,
       count(*) FILTER (is_signup AND account_status = 'ACTIVE') AS passed_registrations,
       count(kyc_passed_at) FILTER (is_signup) AS kyc_registrations,
       count(*) FILTER (NOT is_signup) AS ftds,
       kyc_registrations / nullif(registrations, 0) AS kyc_rate,
       ftds / nullif(registrations, 0) AS ftd_rate,
       ftds / nullif(kyc_registrations, 0) AS ftd_kyc_rate,
       ftds * CASE WHEN site = 'us_metro' THEN 150 WHEN site IN ('us_east', 'ca_north') THEN 250
                   WHEN site IN ('us_plains', 'us_peaks', 'us_desert') THEN 200 ELSE 0 END AS commission
FROM steps
GROUP BY site, report_month
