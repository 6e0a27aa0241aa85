SELECT id, registration_date, registration_type, country, batch_at AS last_batch_at
FROM (
    SELECT * FROM players
    UNION ALL BY NAME
    SELECT * FROM parsed_records WHERE valid AND feed = 'players'
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_at DESC NULLS LAST, line DESC) = 1
