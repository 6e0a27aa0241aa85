WITH marked AS (
    SELECT player_id, game_date,
           game_date - (dense_rank() OVER (PARTITION BY player_id ORDER BY game_date))::INTEGER AS run
    FROM game_transactions
), streaks AS (
    SELECT player_id, count(DISTINCT game_date) AS length, min(game_date) AS since, max(game_date) AS until
    FROM marked
    GROUP BY player_id, run
)
SELECT player_id, sum(length)::BIGINT AS betting_days, count(*) AS streak_count, max(length)::INTEGER AS longest_days,
       first(since ORDER BY length DESC, since) AS longest_from, first(until ORDER BY length DESC, since) AS longest_to
FROM streaks
GROUP BY player_id
