SELECT event_month AS summary_month, country,
       trunc(coalesce(sum(amount_usd) FILTER (fact = 'deposits'), 0), 2)::DECIMAL(38, 2) AS deposits_usd,
       trunc(coalesce(sum(amount_usd) FILTER (fact = 'withdrawals'), 0), 2)::DECIMAL(38, 2) AS withdrawals_usd,
       trunc(coalesce(sum(amount_usd) FILTER (fact = 'game_transactions'), 0), 2)::DECIMAL(38, 2) AS bets_usd
FROM priced_facts
JOIN players ON players.id = player_id
GROUP BY event_month, country
