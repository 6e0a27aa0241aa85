WITH measured AS (
    SELECT *, CASE column_name WHEN 'amount' THEN 2 ELSE 6 END AS places,
           ltrim(replace(regexp_extract(text, '^[+-]?([0-9.]*)', 1), '.', ''), '0') AS digits,
           length(regexp_extract(text, '\.([0-9]*)', 1))
               - coalesce(try_cast(regexp_extract(text, '[eE]([+-]?[0-9]+)$', 1) AS DOUBLE), 0) AS written_scale,
           length(digits) - written_scale AS whole_digits
    FROM feed_fields
    WHERE column_name IN ('amount', 'rate_to_usd')
), judged AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, '(?i)[+-]?(nan|inf|infinity)') THEN 'value must be finite'
                WHEN NOT regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    THEN 'expected decimal'
                WHEN text LIKE '-%' OR digits = '' OR whole_digits <= -places
                    THEN 'minimum is 0.' || lpad('1', places, '0')
                WHEN written_scale > places THEN 'maximum scale is ' || places
                WHEN whole_digits > 18 - places THEN 'out of range' END AS message
    FROM measured
)
SELECT feed, batch_at, line, column_name,
       (CASE WHEN message IS NULL THEN rpad(digits, (whole_digits + 6)::INTEGER, '0') END::DECIMAL(31, 0) * 0.000001)
           ::DECIMAL(38, 6) AS parsed,
       message
FROM judged
