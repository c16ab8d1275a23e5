-- Subscribers and list prices per partner and billing state.
-- uses: subscription_base, subscription_billing_states
SELECT period_start, partner, billing_state, count(DISTINCT user_id) AS users, count(*) AS subscriptions,
       coalesce(sum(price), 0)::DECIMAL(28,2) AS list_price
FROM subscription_base JOIN subscription_billing_states USING (subscription_id, user_id)
GROUP BY ALL
