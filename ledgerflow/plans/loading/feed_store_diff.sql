WITH ids AS (
    SELECT fact AS feed, coalesce(min(r.event_month), min(f.event_month)) AS event_month,
           CASE WHEN count(f.amount) = 0 THEN 'new'
                WHEN count(r.amount) = 0 THEN 'not_sent'
                WHEN bool_or((r.event_date, r.player_id, r.provider_id, r.amount, r.currency, coalesce(r.game_id, 0))
                           = (f.event_date, f.player_id, f.provider_id, f.amount, f.currency, coalesce(f.game_id, 0)))
                    THEN 'same'
                ELSE 'changed' END AS diff_kind
    FROM latest_fact_records r
    FULL JOIN all_facts f USING (fact, id)
    GROUP BY fact, id
)
SELECT *, count(*) AS id_count FROM ids GROUP BY ALL
