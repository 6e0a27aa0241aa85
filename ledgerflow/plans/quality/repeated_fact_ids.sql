SELECT fact, id,
       CASE WHEN count(DISTINCT event_month) > 1 THEN 'several_months'
            WHEN count(DISTINCT (player_id, event_date, provider_id, game_id, amount, currency)) > 1 THEN 'versions'
            ELSE 'copies' END AS repeat_kind,
       count(*) AS stored_rows, min(event_date) AS first_date, max(event_date) AS last_date
FROM all_facts
GROUP BY fact, id
HAVING count(*) > 1
