SELECT batch_at, line, id AS game_id, provider_id,
       EXISTS (
           SELECT 1 FROM parsed_records p
           WHERE p.feed = 'providers' AND p.valid AND p.id = g.provider_id AND p.batch_at <= g.batch_at
       ) AS announced
FROM parsed_records g
WHERE feed = 'games' AND provider_id IS NOT NULL AND provider_id NOT IN (SELECT id FROM providers)
