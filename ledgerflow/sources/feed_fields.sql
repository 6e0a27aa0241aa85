-- One row per archived record and field that its feed uses, with the trimmed text.
SELECT *, regexp_replace(coalesce(raw_value, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text
FROM (
    SELECT feed, batch_at, line, column_name, raw_value
    FROM catalog_feed UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (id, entry_name, provider_id))
    WHERE column_name <> 'provider_id' OR feed = 'games'
    UNION ALL
    SELECT 'players', batch_at, line, column_name, raw_value
    FROM player_feed
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (id, registration_date, registration_type, country))
    UNION ALL
    SELECT 'exchange_rates', batch_at, line, column_name, raw_value
    FROM rate_feed UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (rate_date, currency, rate_to_usd))
    UNION ALL
    SELECT feed, batch_at, line, column_name, raw_value
    FROM fact_feed UNPIVOT INCLUDE NULLS (
        raw_value FOR column_name IN (id, player_id, event_date, provider_id, amount, currency, game_id)
    )
    WHERE column_name <> 'game_id' OR feed = 'game_transactions'
)
