-- The rates of every segment and month at its first level with enough history; null without one.
-- uses: lookback_pairs
WITH tests AS (
    SELECT *, same_product AND same_panel AND same_payer AS core,
           CASE network || ' ' || pool
               WHEN 'INN claim' THEN [core AND same_type AND same_name, core AND same_type, core AND same_name, core,
                                      same_panel AND same_payer, same_product AND same_payer, same_product]
               WHEN 'OON claim' THEN [core AND same_type AND same_name, core AND same_name, core AND same_type, core,
                                      same_panel AND same_payer, same_product AND same_payer,
                                      same_product AND same_panel, same_product]
               WHEN 'INN cash' THEN [same_product AND same_payer, same_product]
               ELSE [same_panel AND same_payer, same_product AND same_payer, same_product AND same_panel, same_product]
           END AS levels
    FROM lookback_pairs
),
per_level AS (
    SELECT network, pool, completed_month, product, panel, payer_id, plan_type, plan_name, level_no,
           coalesce(sum(order_count) FILTER (fits), 0) AS orders,
           sum(charges) FILTER (fits) AS charges,
           sum(payer_cash) FILTER (fits) AS payer_cash,
           sum(patient_cash) FILTER (fits) AS patient_cash
    FROM (SELECT *, unnest(levels) AS fits, generate_subscripts(levels, 1) AS level_no FROM tests)
    GROUP BY ALL
),
best AS (
    SELECT *, orders > if(network = 'INN', 3, 0) AS is_enough
    FROM per_level
    QUALIFY row_number() OVER (
        PARTITION BY network, pool, completed_month, product, panel, payer_id, plan_type, plan_name
        ORDER BY is_enough DESC, level_no) = 1
)
SELECT network, pool, completed_month, product, panel, payer_id, plan_type, plan_name,
       if(is_enough, level_no, NULL)::INTEGER AS match_level,
       if(is_enough, orders, NULL)::BIGINT AS lookback_orders,
       if(is_enough, payer_cash / nullif(charges, 0), NULL) AS revenue_percent,
       if(is_enough, patient_cash / orders, NULL) AS avg_payment
FROM best
