SELECT feed, batch_at, line, coalesce(id::VARCHAR, rate_date || ':' || currency) AS parsed_key,
       min(line) OVER (PARTITION BY feed, batch_at, parsed_key) AS first_line
FROM parsed_records
WHERE parsed_key IS NOT NULL
QUALIFY line > first_line
