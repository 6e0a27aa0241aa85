SELECT event_month, player_id, (sum(count(*)) OVER (PARTITION BY event_month))::BIGINT AS month_rows,
       count(*) AS bet_rows
FROM all_facts
WHERE fact = 'game_transactions'
GROUP BY event_month, player_id
QUALIFY bet_rows * 100 >= month_rows
