WITH accepted AS (
    SELECT file_id, feed FROM csv_header_check WHERE verdict = 'ok'
    EXCEPT
    SELECT file_id, feed FROM csv_ragged_rows WHERE problem = 'too_many'
), names AS (
    SELECT file_id, feed, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS place
    FROM csv_records
    JOIN accepted USING (file_id, feed)
    WHERE record_no = 1
)
SELECT file_id, feed, record_no, column_name, coalesce(fields[place], '') AS raw_value
FROM csv_records
JOIN names USING (file_id, feed)
WHERE record_no > 1
