WITH members AS (
    SELECT id, registration_date, date_trunc('month', registration_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_players
    FROM players
)
SELECT cohort_month, date_diff('month', cohort_month, game_date)::INTEGER AS months_since, cohort_players,
       count(DISTINCT player_id) AS active_players, active_players / cohort_players AS retention
FROM members
JOIN game_transactions ON player_id = members.id AND game_date >= registration_date
GROUP BY cohort_month, months_since, cohort_players
