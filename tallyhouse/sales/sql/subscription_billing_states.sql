-- The subscriptions that hold each user's lowest-ranked billing state for March 2019.
-- uses: real_subscriptions
WITH used AS (
    SELECT *, [d FOR d IN devices IF d.joined_at IS NOT NULL] AS joined,
           len([d FOR d IN devices IF d.joined_at IS NOT NULL AND d.revoked_at IS NULL]) > 0 AS is_online,
           is_live AND plan_code <> 'free' AS is_paying,
           strftime(created_on, '%Y-%m') AS created, strftime(ended_on, '%Y-%m') AS ended
    FROM real_subscriptions WHERE len(joined) > 0
),
states AS (
    SELECT subscription_id, user_id,
           CASE WHEN is_online AND created < '2019-03' AND (is_paying OR ended > '2019-03') THEN '1 existing'
                WHEN is_online AND is_paying AND created = '2019-03' AND EXISTS (
                    SELECT 1 FROM used e
                    WHERE e.user_id = u.user_id AND e.plan_code = u.plan_code AND e.ended = '2019-03'
                      AND u.created_on - e.ended_on BETWEEN 0 AND 14) THEN '1 resubscribed'
                WHEN is_online AND is_paying AND created = '2019-03' THEN '2 new'
                WHEN is_online AND ended >= '2019-03' THEN '2 canceled'
                WHEN is_online AND is_live AND plan_code = 'free' THEN '2 free'
                WHEN ended = '2019-03' THEN '3 canceled_offline'
                WHEN is_live AND created < '2019-04' THEN '4 active_offline'
                WHEN ended > '2019-03' THEN '5 ending_offline' END AS state
    FROM used u
)
SELECT subscription_id, user_id, state[3:] AS billing_state, state[1]::INTEGER AS state_rank
FROM states
QUALIFY state_rank = min(state_rank) OVER (PARTITION BY user_id)
