SELECT * EXCLUDE (event_month)
FROM all_facts
QUALIFY row_number() OVER (
    PARTITION BY fact, event_date, player_id, currency, id, game_id,
                 CASE fact WHEN 'game_transactions' THEN provider_id END
    ORDER BY loaded_at DESC, amount DESC, provider_id DESC
) = 1
