SELECT feed AS fact, id, player_id, event_date, provider_id, game_id, amount, currency,
       batch_at AS loaded_at, event_month
FROM fact_records
WHERE valid
QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY batch_at DESC, line DESC) = 1
