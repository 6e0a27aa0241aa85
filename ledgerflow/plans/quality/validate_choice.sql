SELECT feed, batch_at, line, column_name,
       CASE WHEN column_name = 'currency' AND upper(text) IN ('EUR', 'GBP', 'RUB', 'USD') THEN upper(text)
            WHEN column_name <> 'currency' AND lower(text) IN ('premium', 'standard', 'vip') THEN lower(text)
       END AS parsed,
       CASE WHEN parsed IS NOT NULL THEN NULL
            WHEN text = '' THEN 'value is required'
            WHEN column_name = 'currency' THEN 'expected one of [''EUR'', ''GBP'', ''RUB'', ''USD'']'
            ELSE 'expected one of [''premium'', ''standard'', ''vip'']' END AS message
FROM feed_fields
WHERE column_name IN ('currency', 'registration_type') AND feed <> 'exchange_rates'
