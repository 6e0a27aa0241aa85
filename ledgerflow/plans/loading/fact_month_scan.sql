SELECT (year(game_date) * 100 + month(game_date))::INTEGER AS month_key, *
FROM game_transactions
WHERE month_key IN (202402, 202412, 202506, 202601)
