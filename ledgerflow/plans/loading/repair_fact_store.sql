SELECT fact, id, player_id, event_date, provider_id, game_id, amount, currency, loaded_at,
       CASE WHEN row_number() OVER newest_first > 1 THEN 'superseded'
            WHEN player_id NOT IN (SELECT id FROM players) THEN 'no_player'
            WHEN provider_id NOT IN (SELECT id FROM providers) THEN 'no_provider'
            WHEN game_id IS NOT NULL AND game_id NOT IN (SELECT id FROM games) THEN 'no_game'
            WHEN NOT EXISTS (FROM exchange_rates r WHERE r.rate_date = f.event_date AND r.currency = f.currency)
                THEN 'no_rate'
            ELSE 'kept' END AS outcome
FROM all_facts f
WINDOW newest_first AS (
    PARTITION BY fact, id ORDER BY (loaded_at, amount, provider_id, event_date, player_id, game_id, currency) DESC
)
