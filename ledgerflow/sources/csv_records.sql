-- Every record of the archived files, the header included.
WITH unmarked AS (
    SELECT file_id, feed, line_no,
           CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_id, feed)
                THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END AS text,
           length(line_text) - length(replace(line_text, '"', '')) AS quotes
    FROM csv_lines
), placed AS (
    SELECT *, (sum(quotes) OVER (PARTITION BY file_id, feed ORDER BY line_no) - quotes) % 2 = 1 AS continues
    FROM unmarked
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY file_id, feed ORDER BY line_no) AS record_no
    FROM placed
    WHERE continues OR text <> ''
)
SELECT file_id, feed, record_no, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(string_agg(text, chr(10) ORDER BY line_no) || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
       ] AS fields
FROM numbered
GROUP BY file_id, feed, record_no
