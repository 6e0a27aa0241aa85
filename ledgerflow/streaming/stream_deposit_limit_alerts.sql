SELECT player_id, date_trunc('week', event_date)::DATE AS week_start, count(*) AS deposit_rows,
       sum(amount_usd) AS deposits_usd
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM priced_facts WHERE fact = 'deposits')
GROUP BY player_id, week_start
HAVING deposits_usd > 1000
