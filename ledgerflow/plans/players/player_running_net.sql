SELECT player_id, event_date, deposits_usd - withdrawals_usd AS net_usd,
       sum(net_usd) OVER (PARTITION BY player_id ORDER BY event_date) AS running_net_usd, deposits_30d_usd
FROM player_days
WHERE facts <> ['game_transactions']
