SELECT feed, batch_at, line, column_name,
       CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND text NOT LIKE '0000%'
            THEN try_cast(text AS DATE) END AS parsed,
       CASE WHEN parsed IS NULL THEN 'expected YYYY-MM-DD' END AS message
FROM feed_fields
WHERE column_name IN ('event_date', 'registration_date', 'rate_date')
