-- The VIP code with which a player ended each local day on which it was set.
-- uses: local_entries
SELECT player_id, report_date AS changed_on, new_level
FROM local_entries WHERE kind = 'VIP_LEVEL'
QUALIFY row_number() OVER (PARTITION BY player_id, report_date ORDER BY occurred_at DESC, entry_id DESC) = 1
