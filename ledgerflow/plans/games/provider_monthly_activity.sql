SELECT event_month, provider_id, provider_name, count(DISTINCT player_id) AS active_players,
       trunc(coalesce(sum(amount_usd) FILTER (fact = 'deposits'), 0), 2)::DECIMAL(38, 2) AS deposits_usd,
       trunc(coalesce(sum(amount_usd) FILTER (fact = 'withdrawals'), 0), 2)::DECIMAL(38, 2) AS withdrawals_usd,
       trunc(coalesce(sum(amount_usd) FILTER (fact = 'game_transactions'), 0), 2)::DECIMAL(38, 2) AS bets_usd
FROM priced_facts
LEFT JOIN providers ON providers.id = provider_id
GROUP BY event_month, provider_id, provider_name
