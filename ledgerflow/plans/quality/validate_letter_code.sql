-- DuckDB changes case letter by letter, so the sharp s is expanded by hand.
SELECT feed, batch_at, line, column_name,
       CASE WHEN regexp_full_match(code, '\pL+') AND length(code) = CASE feed WHEN 'players' THEN 2 ELSE 3 END
            THEN code END AS parsed,
       CASE WHEN parsed IS NOT NULL THEN NULL
            WHEN text = '' THEN 'value is required'
            WHEN feed = 'players' THEN 'Country must be a two-letter code'
            ELSE 'Currency must be a three-letter code' END AS message
FROM (SELECT *, upper(replace(text, 'ß', 'ss')) AS code FROM feed_fields)
WHERE column_name = 'country' OR (column_name = 'currency' AND feed = 'exchange_rates')
