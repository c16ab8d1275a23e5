-- The last value of every opportunity field, once every change has arrived.
SELECT DISTINCT ON (opportunity_id, field_name)
       opportunity_id, field_name, new_value AS current_value, change_id, changed_at::DATE AS changed_on
FROM opportunity_changes
WHERE NOT is_deleted AND new_value IS NOT NULL
  AND field_name IN ('stage', 'forecast_category', 'close_date', 'amount', 'arr', 'incremental_arr')
ORDER BY changed_at DESC, change_id DESC
