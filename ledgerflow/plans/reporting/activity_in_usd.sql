SELECT fact, f.id, event_date, player_id, country, currency, amount, rate_to_usd, amount_usd
FROM priced_facts f
JOIN players ON players.id = player_id
