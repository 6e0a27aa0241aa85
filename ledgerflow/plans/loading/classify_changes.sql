WITH compared AS (
    SELECT batch_at, r.id, p.id IS NULL AS is_new,
           concat_ws(',', CASE WHEN r.registration_date <> p.registration_date THEN 'registration_date' END,
                          CASE WHEN r.registration_type <> p.registration_type THEN 'registration_type' END,
                          CASE WHEN r.country <> p.country THEN 'country' END) AS changed_columns
    FROM first_player_records r
    LEFT JOIN players p ON p.id = r.id
)
SELECT batch_at, id,
       CASE WHEN is_new THEN 'inserted' WHEN changed_columns = '' THEN 'unchanged' ELSE 'updated' END AS change_kind,
       changed_columns
FROM compared
