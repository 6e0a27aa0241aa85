WITH lookups AS (
    SELECT fact, event_month, 'players' AS parent_table, player_id::VARCHAR AS lookup,
           player_id NOT IN (SELECT id FROM players) AS missing
    FROM all_facts
    UNION ALL
    SELECT fact, event_month, 'providers', provider_id::VARCHAR, provider_id NOT IN (SELECT id FROM providers)
    FROM all_facts
    UNION ALL
    SELECT fact, event_month, 'games', game_id::VARCHAR, game_id NOT IN (SELECT id FROM games)
    FROM all_facts
    WHERE fact = 'game_transactions'
    UNION ALL
    SELECT fact, event_month, 'exchange_rates', event_date || f.currency, rate_date IS NULL
    FROM all_facts f
    LEFT JOIN exchange_rates r ON rate_date = event_date AND r.currency = f.currency
)
SELECT fact, event_month, parent_table, count(*) AS fact_rows, count(*) FILTER (missing) AS orphan_rows,
       count(DISTINCT lookup) FILTER (missing) AS missing_keys
FROM lookups
GROUP BY fact, event_month, parent_table
