SELECT feed, batch_at, line, nullif(text, '') AS parsed, CASE text WHEN '' THEN 'value is required' END AS message
FROM feed_fields
WHERE column_name = 'entry_name'
