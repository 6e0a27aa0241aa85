-- Every archived record with its typed fields, and whether all of them are valid.
SELECT feed, batch_at, line, bool_and(parsed IS NOT NULL) AS valid,
       (max(parsed) FILTER (column_name = 'id'))::BIGINT AS id,
       (max(parsed) FILTER (column_name = 'player_id'))::BIGINT AS player_id,
       (max(parsed) FILTER (column_name = 'provider_id'))::BIGINT AS provider_id,
       (max(parsed) FILTER (column_name = 'game_id'))::BIGINT AS game_id,
       (max(parsed) FILTER (column_name = 'event_date'))::DATE AS event_date,
       date_trunc('month', event_date)::DATE AS event_month,
       (max(parsed) FILTER (column_name = 'amount'))::DECIMAL(18, 2) AS amount,
       max(parsed) FILTER (column_name = 'currency') AS currency,
       (max(parsed) FILTER (column_name = 'registration_date'))::DATE AS registration_date,
       max(parsed) FILTER (column_name = 'registration_type') AS registration_type,
       max(parsed) FILTER (column_name = 'country') AS country,
       (max(parsed) FILTER (column_name = 'rate_date'))::DATE AS rate_date,
       (max(parsed) FILTER (column_name = 'rate_to_usd'))::DECIMAL(18, 6) AS rate_to_usd
FROM checked_fields
GROUP BY feed, batch_at, line
