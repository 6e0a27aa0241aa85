WITH sent AS (
    SELECT feed, batch_at, id, coalesce(parsed, '') AS name, provider_id
    FROM parsed_records
    JOIN validate_required USING (feed, batch_at, line)
    WHERE id IS NOT NULL
    QUALIFY line = min(line) OVER (PARTITION BY feed, batch_at, id)
), held AS (
    SELECT 'providers' AS feed, id, provider_name AS name, NULL AS provider_id FROM providers
    UNION ALL
    SELECT 'games', id, game_name, provider_id FROM games
), merged AS (
    SELECT * FROM sent
    UNION ALL
    SELECT feed, batch_at, id, name, provider_id
    FROM held
    JOIN (SELECT DISTINCT feed, batch_at FROM catalog_feed) USING (feed)
    ANTI JOIN sent USING (feed, batch_at, id)
), judged AS (
    SELECT feed, batch_at, name = '' AS name_not_blank,
           CASE feed WHEN 'providers' THEN name <> '' AND count(*) OVER (PARTITION BY feed, batch_at, name) > 1
           END AS name_unique,
           CASE feed WHEN 'games' THEN length(name) > 255 END AS name_length,
           CASE feed WHEN 'games' THEN provider_id IS NULL END AS provider_not_null,
           CASE feed WHEN 'games' THEN provider_id IS NOT NULL AND provider_id NOT IN (SELECT id FROM providers)
           END AS provider_exists
    FROM merged
)
SELECT feed, batch_at, check_name, count(*) AS checked_rows, count(*) FILTER (fails) AS failing_rows
FROM judged
UNPIVOT (fails FOR check_name IN (name_not_blank, name_unique, name_length, provider_not_null, provider_exists))
GROUP BY feed, batch_at, check_name
