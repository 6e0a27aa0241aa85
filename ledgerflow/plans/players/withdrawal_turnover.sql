SELECT player_id, event_date AS withdrawal_date, withdrawals_usd, deposits_30d_usd, bets_30d_usd,
       bets_30d_usd < deposits_30d_usd AS low_turnover
FROM player_days
WHERE list_contains(facts, 'withdrawals')
