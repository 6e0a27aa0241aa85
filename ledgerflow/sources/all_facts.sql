-- The three fact tables in their shared shape.
SELECT *, date_trunc('month', event_date)::DATE AS event_month
FROM (
    SELECT 'deposits' AS fact, id, player_id, deposit_date AS event_date, provider_id, NULL::BIGINT AS game_id,
           amount, currency, loaded_at
    FROM deposits
    UNION ALL
    SELECT 'withdrawals', id, player_id, withdrawal_date, provider_id, NULL, amount, currency, loaded_at
    FROM withdrawals
    UNION ALL
    SELECT 'game_transactions', id, player_id, game_date, provider_id, game_id, amount, currency, loaded_at
    FROM game_transactions
)
