SELECT players.id AS player_id, country, registration_type,
       coalesce(sum(amount_usd) FILTER (fact = 'deposits'), 0) AS deposits_usd,
       coalesce(sum(amount_usd) FILTER (fact = 'withdrawals'), 0) AS withdrawals_usd,
       coalesce(sum(amount_usd) FILTER (fact = 'game_transactions'), 0) AS bets_usd,
       deposits_usd - withdrawals_usd AS net_usd,
       count(DISTINCT event_date) AS active_days, min(event_date) AS first_date, max(event_date) AS last_date,
       count(*) FILTER (event_date < registration_date) AS early_rows
FROM players
LEFT JOIN priced_facts f ON f.player_id = players.id
GROUP BY players.id, country, registration_type
