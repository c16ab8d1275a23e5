-- Players who are not internal, with the zone that their days follow and their currency's dollar rate.
SELECT *,
       CASE WHEN time_zone SIMILAR TO 'America/(New_York|Chicago|Denver|Phoenix|Toronto|Mexico_City|Bogota|Lima)'
            THEN time_zone ELSE 'UTC' END AS zone,
       timezone(zone, timezone('UTC', signup_at))::DATE AS signup_day,
       timezone(zone, timezone('UTC', first_deposit_at))::DATE AS first_deposit_day,
       CASE left(site, 3) WHEN 'ca_' THEN 'Canada' WHEN 'mx_' THEN 'Mexico' WHEN 'co_' THEN 'Colombia'
                          WHEN 'pe_' THEN 'Peru' ELSE 'US' END AS market,
       (CASE currency WHEN 'CAD' THEN 1.3 WHEN 'MXN' THEN 19 WHEN 'COP' THEN 3100 WHEN 'PEN' THEN 3.3
                      ELSE 1 END)::DOUBLE AS dollar_rate
FROM players
WHERE NOT is_internal
