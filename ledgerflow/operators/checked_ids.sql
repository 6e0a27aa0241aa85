SELECT *, CASE WHEN message IS NULL THEN try_cast(text AS BIGINT) END AS parsed
FROM (
    SELECT *,
           CASE WHEN column_name IN ('provider_id', 'game_id') AND feed <> 'games'
                THEN 4294967295 ELSE 9223372036854775807 END AS maximum,
           CASE WHEN NOT regexp_full_match(text, '[+-]?[0-9]+') THEN 'expected integer'
                WHEN regexp_full_match(text, '-.*|\+?0+') THEN 'minimum is 1'
                WHEN (try_cast(text AS BIGINT) <= maximum) IS NOT TRUE THEN 'maximum is ' || maximum END AS message
    FROM feed_fields
    WHERE column_name IN ('id', 'player_id', 'provider_id', 'game_id')
)
