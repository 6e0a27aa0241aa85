SELECT event_month, country,
       (row_number() OVER (PARTITION BY event_month, country ORDER BY sum(amount_usd) DESC, game_id))::INTEGER
           AS list_position,
       game_id, game_name, count(*) AS bet_rows, sum(amount_usd) AS bets_usd
FROM priced_facts
JOIN players ON players.id = player_id
JOIN games ON games.id = game_id
GROUP BY event_month, country, game_id, game_name
QUALIFY list_position <= 5
