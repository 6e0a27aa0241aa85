WITH sent AS (
    SELECT id AS player_id, arg_max(country, (batch_at, line)) AS new_country
    FROM parsed_records
    WHERE valid AND feed = 'players'
    GROUP BY id
)
SELECT event_month AS summary_month, country AS old_country, new_country, count(DISTINCT player_id) AS moved_players,
       coalesce(sum(amount_usd) FILTER (fact = 'deposits'), 0) AS deposits_usd,
       coalesce(sum(amount_usd) FILTER (fact = 'withdrawals'), 0) AS withdrawals_usd,
       coalesce(sum(amount_usd) FILTER (fact = 'game_transactions'), 0) AS bets_usd
FROM priced_facts
JOIN sent USING (player_id)
JOIN players ON players.id = player_id AND country <> new_country
GROUP BY event_month, country, new_country
