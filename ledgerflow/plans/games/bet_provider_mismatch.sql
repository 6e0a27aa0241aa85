SELECT game_id, b.provider_id AS booked_provider_id, g.provider_id AS owner_provider_id,
       b.provider_id IN (SELECT id FROM providers) AS booked_provider_known, count(*) AS bet_rows,
       count(DISTINCT player_id) AS player_count, min(game_date) AS first_date, max(game_date) AS last_date
FROM game_transactions b
JOIN games g ON g.id = game_id AND g.provider_id <> b.provider_id
GROUP BY game_id, b.provider_id, g.provider_id
