-- Each subscription's type, price and managing partners for March 2019.
-- uses: real_subscriptions
WITH managing AS (
    SELECT DISTINCT subscription_id, p.partner
    FROM (SELECT subscription_id, unnest(partners) AS p FROM real_subscriptions)
    QUALIFY p.partner IS NOT NULL
        AND if(bool_or(p.removed_on IS NULL) OVER (PARTITION BY subscription_id),
               p.removed_on IS NULL, p.removed_on >= DATE '2019-03-01')
)
SELECT subscription_id, partner, user_id,
       CASE WHEN NOT is_live THEN 'Canceled User' WHEN plan_code = 'free' THEN 'Free User'
            WHEN created_on < DATE '2019-03-01' THEN 'Existing User' ELSE 'New User' END AS user_type,
       (price_cents / 100)::DECIMAL(18,2) AS price, DATE '2019-03-01' AS period_start, DATE '2019-03-31' AS period_end
FROM real_subscriptions LEFT JOIN managing USING (subscription_id)
