-- The periods of every opportunity, with six fields as they stood.
WITH logged AS (
    SELECT DISTINCT opportunity_id, field_name, changed_at, change_id,
           [CASE WHEN field_name IN ('stage', 'forecast_category') THEN v
                 WHEN field_name = 'close_date' THEN if(v SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(v AS DATE)::VARCHAR, NULL)
                 WHEN v SIMILAR TO '-?\d{1,16}(\.\d\d?)?' THEN v END
            FOR v IN [old_value, new_value]] AS vals
    FROM opportunity_changes
    WHERE NOT is_deleted AND field_name IN ('stage', 'forecast_category', 'close_date', 'amount', 'arr', 'incremental_arr')
),
changes AS (
    SELECT opportunity_id, field_name, changed_at, if(field_name = 'close_date', 0, change_id) AS tie,
           min(vals[1]) AS old_value, max(vals[2]) AS new_value
    FROM logged WHERE coalesce(vals[1], vals[2]) IS NOT NULL GROUP BY ALL
),
starts AS (
    SELECT opportunity_id, created_at::DATE AS start_date FROM opportunities
    UNION
    SELECT opportunity_id, changed_at::DATE FROM changes
),
cells AS (
    SELECT opportunity_id, start_date,
           unnest(['stage', 'forecast_category', 'close_date', 'amount', 'arr', 'incremental_arr']) AS field_name,
           unnest([stage, forecast_category, close_date::VARCHAR, amount::VARCHAR, arr::VARCHAR, incremental_arr::VARCHAR])
               AS current_value
    FROM starts JOIN opportunities USING (opportunity_id)
    WHERE NOT is_deleted AND start_date BETWEEN created_at::DATE AND DATE '2019-04-15'
),
held AS (
    SELECT opportunity_id, start_date, field_name,
           coalesce(last(new_value ORDER BY changed_at, tie) FILTER (new_value IS NOT NULL AND changed_at::DATE <= start_date),
                    first(old_value ORDER BY changed_at, tie),
                    current_value) AS value
    FROM cells LEFT JOIN changes USING (opportunity_id, field_name)
    GROUP BY opportunity_id, start_date, field_name, current_value
)
SELECT opportunity_id, start_date,
       lead(start_date - 1, 1, DATE '2019-04-15') OVER (PARTITION BY opportunity_id ORDER BY start_date) AS end_date,
       max(value) FILTER (field_name = 'stage') AS stage,
       max(value) FILTER (field_name = 'forecast_category') AS forecast_category,
       (max(value) FILTER (field_name = 'close_date'))::DATE AS close_date,
       (max(value) FILTER (field_name = 'amount'))::DECIMAL(18,2) AS amount,
       (max(value) FILTER (field_name = 'arr'))::DECIMAL(18,2) AS arr,
       (max(value) FILTER (field_name = 'incremental_arr'))::DECIMAL(18,2) AS incremental_arr
FROM held
GROUP BY opportunity_id, start_date
