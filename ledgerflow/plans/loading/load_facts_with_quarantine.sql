WITH faults AS (
    SELECT feed, batch_at, line, id,
           CASE WHEN NOT valid THEN 'invalid'
                WHEN line > min(line) OVER (PARTITION BY feed, batch_at, id, valid) THEN 'repeated'
                WHEN (feed, batch_at, line) IN (SELECT (feed, batch_at, line) FROM moved_ids) THEN 'moved_id'
                WHEN player_id NOT IN (SELECT id FROM players) OR provider_id NOT IN (SELECT id FROM providers)
                     OR (game_id IS NOT NULL AND game_id NOT IN (SELECT id FROM games))
                     OR event_date || currency NOT IN (SELECT rate_date || currency FROM exchange_rates) THEN 'orphan'
           END AS fault
    FROM fact_records
)
SELECT feed, batch_at, line, id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN batch_at < max(batch_at) OVER (PARTITION BY feed, id, fault) THEN 'superseded'
            ELSE 'published' END AS outcome
FROM faults
