WITH accepted AS (
    SELECT feed, batch_at
    FROM fact_records
    GROUP BY feed, batch_at
    HAVING count(DISTINCT id) = count(*) AND count(event_date) = count(*)
       AND bool_and(valid OR event_date < DATE '2025-04-10')
)
SELECT feed, batch_at AS loaded_at, id, player_id, event_date, provider_id, amount, currency, game_id,
       (year(event_date) * 100 + month(event_date))::INTEGER AS month_key
FROM fact_records
JOIN accepted USING (feed, batch_at)
WHERE event_date >= DATE '2025-04-10'
