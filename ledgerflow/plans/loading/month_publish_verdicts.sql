WITH incoming AS (
    SELECT feed, batch_at, event_month, id, player_id, provider_id, game_id, event_date, currency, true AS is_incoming,
           (feed, batch_at, line) IN (SELECT (feed, batch_at, line) FROM moved_ids) AS moved
    FROM fact_records
    WHERE valid
    QUALIFY line = min(line) OVER (PARTITION BY feed, batch_at, id)
), merged AS (
    SELECT * FROM incoming
    UNION ALL
    SELECT feed, batch_at, event_month, id, player_id, provider_id, game_id, event_date, currency, false, false
    FROM (SELECT fact AS feed, * FROM all_facts)
    JOIN (SELECT DISTINCT feed, batch_at, event_month FROM incoming) USING (feed, event_month)
    ANTI JOIN incoming USING (feed, batch_at, event_month, id)
), months AS (
    SELECT feed, batch_at, event_month, count(*) FILTER (is_incoming) AS incoming_rows,
           count(*) FILTER (NOT is_incoming) AS retained_rows,
           count(*) FILTER (moved) AS moved_id,
           count(*) FILTER (player_id NOT IN (SELECT id FROM players)) AS no_player,
           count(*) FILTER (provider_id NOT IN (SELECT id FROM providers)) AS no_provider,
           count(game_id) FILTER (game_id NOT IN (SELECT id FROM games)) AS no_game,
           count(*) FILTER (rate_date IS NULL) AS no_rate
    FROM merged
    LEFT JOIN exchange_rates r ON rate_date = event_date AND r.currency = merged.currency
    GROUP BY feed, batch_at, event_month
)
SELECT feed, batch_at, event_month, incoming_rows, retained_rows,
       CASE WHEN moved_id > 0 THEN 'moved_id' WHEN no_player > 0 THEN 'no_player'
            WHEN no_provider > 0 THEN 'no_provider' WHEN no_game > 0 THEN 'no_game'
            WHEN no_rate > 0 THEN 'no_rate' ELSE 'ok' END AS verdict,
       coalesce([n FOR n IN [moved_id, no_player, no_provider, no_game, no_rate] IF n > 0][1], 0) AS failing_rows,
       bool_and(verdict = 'ok') OVER (PARTITION BY feed, batch_at ORDER BY event_month) AS would_publish
FROM months
