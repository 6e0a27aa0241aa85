SELECT *
FROM parsed_records
WHERE valid AND feed = 'players'
QUALIFY line = min(line) OVER (PARTITION BY batch_at, id)
