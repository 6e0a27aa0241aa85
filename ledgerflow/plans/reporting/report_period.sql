WITH requests (request_no, date_from, date_to, lookback) AS (
    VALUES (1, NULL::DATE, NULL::DATE, 0), (2, '2023-12-01', '2024-02-10', 0), (3, '2025-03-15', NULL, 0),
           (4, NULL, NULL, 30), (5, NULL, NULL, 1), (6, '2025-02-01', '2025-01-01', 0), (7, '2025-01-01', NULL, 7),
           (8, NULL, NULL, -1)
), spanned AS (
    SELECT *, CASE WHEN lookback > 0 THEN DATE '2025-07-07' END AS today,
           (SELECT period_from FROM summary_rebuild) AS span_from,
           (SELECT last_day(period_to) FROM summary_rebuild) AS span_to
    FROM requests
), judged AS (
    SELECT request_no, greatest(span_from, date_from, today - (lookback - 1)) AS since,
           least(span_to, date_to, today) AS until,
           CASE WHEN date_from > date_to OR lookback < 0
                     OR (lookback > 0 AND coalesce(date_from, date_to) IS NOT NULL) THEN 'invalid'
                WHEN span_from IS NULL THEN 'empty'
                WHEN since > until THEN 'outside'
                ELSE 'ok' END AS outcome
    FROM spanned
)
SELECT request_no, outcome, CASE outcome WHEN 'ok' THEN since END AS period_from,
       CASE outcome WHEN 'ok' THEN until END AS period_to
FROM judged
