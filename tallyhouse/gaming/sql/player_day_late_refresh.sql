-- Three full builds of the player-day table from what each night knew, and how each differs from the one before.
-- uses: real_players, local_entries, local_wagers
WITH runs AS (
    SELECT run_no::INT AS run_no, DATE '2019-04-12' + run_no::INT AS run_date, if(run_no = 3, DATE 'infinity', run_date) AS known_on
    FROM range(1, 4) r (run_no)
),
calendar AS (
    SELECT run_no, player_id, site, unnest(generate_series(signup_at::DATE - 1, run_date, INTERVAL 1 DAY))::DATE AS report_date
    FROM real_players JOIN runs ON signup_at::DATE <= known_on
),
account AS (
    SELECT run_no, player_id, booking_date AS report_date, count(*) FILTER (kind = 'LOGIN') AS logins,
           sum(amount) FILTER (kind = 'DEPOSIT') AS paid_in, sum(amount) FILTER (is_withdrawal) AS paid_out, sum(bonus) AS bonus
    FROM local_entries JOIN runs ON loaded_at::DATE <= known_on
    GROUP BY run_no, player_id, booking_date
),
play AS (
    SELECT run_no, player_id, report_date, sum(bet_count) AS placed, sum(stake) AS staked, sum(payout) AS won,
           sum(gross) AS taken, sum(gross - coalesce(bonus_stake, 0)) AS net
    FROM local_wagers JOIN runs ON loaded_at::DATE <= known_on
    WHERE is_settled
    GROUP BY ALL
),
built AS (
    SELECT *, [coalesce(figure, 0) FOR figure IN [logins, paid_in, paid_out, bonus, placed::BIGINT, staked, won, taken, net]] AS figures,
           lag(figures) OVER (PARTITION BY player_id, report_date ORDER BY run_no) AS before
    FROM calendar LEFT JOIN account USING (run_no, player_id, report_date) LEFT JOIN play USING (run_no, player_id, report_date)
)
SELECT run_no, report_date, site, count(*) FILTER (before IS NULL) AS added_rows, count(*) FILTER (before != figures) AS changed_rows,
       count(*) AS stored_rows, coalesce(sum(logins), 0)::BIGINT AS sessions,
       (coalesce(sum(paid_in), 0) - coalesce(sum(paid_out), 0))::DECIMAL(28,2) AS net_deposits,
       coalesce(sum(bonus), 0)::DECIMAL(28,2) AS bonus_issued, coalesce(sum(staked), 0)::DECIMAL(28,2) AS bet_amount,
       coalesce(sum(taken), 0)::DECIMAL(28,2) AS ggr, coalesce(sum(net), 0)::DECIMAL(28,2) AS ngr
FROM built
GROUP BY run_no, report_date, site
HAVING added_rows + changed_rows > 0
