-- Every feed field with its parsed value as text, null if it is invalid.
SELECT feed, batch_at, line, column_name, raw_value, parsed
FROM feed_fields
JOIN (
    SELECT feed, batch_at, line, column_name, parsed::VARCHAR AS parsed FROM checked_ids
    UNION ALL SELECT feed, batch_at, line, column_name, parsed::VARCHAR FROM validate_decimal
    UNION ALL SELECT feed, batch_at, line, column_name, parsed::VARCHAR FROM validate_date
    UNION ALL SELECT feed, batch_at, line, column_name, parsed FROM validate_choice
    UNION ALL SELECT feed, batch_at, line, column_name, parsed FROM validate_letter_code
    UNION ALL
    SELECT feed, batch_at, line, 'entry_name', CASE WHEN feed = 'providers' OR length(parsed) <= 255 THEN parsed END
    FROM validate_required
) USING (feed, batch_at, line, column_name)
