-- Production subscriptions of known users on real plans.
SELECT *, created_at::DATE AS created_on, ended_at::DATE AS ended_on,
       ended_at IS NULL AND lower(sub_status) IS DISTINCT FROM 'canceled' AS is_live
FROM subscriptions
WHERE env = 'PROD' AND user_id IS NOT NULL AND plan_code <> 'test'
