-- Each player's USD totals per active day, and over the 30 days that end with it.
SELECT player_id, event_date, list(DISTINCT fact) AS facts,
       coalesce(sum(amount_usd) FILTER (fact = 'deposits'), 0) AS deposits_usd,
       coalesce(sum(amount_usd) FILTER (fact = 'withdrawals'), 0) AS withdrawals_usd,
       coalesce(sum(sum(amount_usd) FILTER (fact = 'deposits')) OVER recent, 0) AS deposits_30d_usd,
       coalesce(sum(sum(amount_usd) FILTER (fact = 'game_transactions')) OVER recent, 0) AS bets_30d_usd
FROM priced_facts
GROUP BY player_id, event_date
WINDOW recent AS (PARTITION BY player_id ORDER BY event_date RANGE INTERVAL 29 DAY PRECEDING)
