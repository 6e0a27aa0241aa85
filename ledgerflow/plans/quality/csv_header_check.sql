WITH files AS (
    SELECT file_id, feed, coalesce(arg_min(fields, record_no), []) AS header, max(record_no) > 1 AS has_data,
           CASE feed
               WHEN 'providers' THEN ['id', 'provider_name']
               WHEN 'games' THEN ['id', 'game_name', 'provider_id']
               WHEN 'players' THEN ['id', 'registration_date', 'registration_type', 'country']
               WHEN 'exchange_rates' THEN ['date', 'currency', 'rate_to_usd']
               WHEN 'deposits' THEN ['id', 'player_id', 'deposit_date', 'provider_id', 'amount', 'currency']
               WHEN 'withdrawals' THEN ['id', 'player_id', 'withdrawal_date', 'provider_id', 'amount', 'currency']
               ELSE ['id', 'player_id', 'game_date', 'amount', 'currency', 'provider_id', 'game_id']
           END AS declared
    FROM (SELECT DISTINCT file_id, feed FROM csv_lines)
    LEFT JOIN csv_records USING (file_id, feed)
    GROUP BY file_id, feed
), compared AS (
    SELECT *,
           list_distinct([name FOR name IN header IF len([other FOR other IN header IF other = name]) > 1]) AS repeated,
           [name FOR name IN declared IF NOT list_contains(header, name)] AS missing,
           list_distinct([name FOR name IN header IF NOT list_contains(declared, name)]) AS extra
    FROM files
)
SELECT file_id, feed,
       CASE WHEN len(repeated) > 0 THEN 'duplicate_columns'
            WHEN len(missing) + len(extra) > 0 THEN 'schema_mismatch'
            WHEN has_data THEN 'ok' ELSE 'no_data' END AS verdict,
       coalesce(array_to_string(list_sort(repeated), '|'), '') AS repeated_names,
       coalesce(array_to_string(list_sort(missing), '|'), '') AS missing_names,
       coalesce(array_to_string(list_sort(extra), '|'), '') AS extra_names
FROM compared
