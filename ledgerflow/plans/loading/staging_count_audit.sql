WITH parts AS (
    SELECT fact, event_month, amount, 'incoming' AS part FROM latest_fact_records
    UNION ALL
    SELECT fact, event_month, f.amount, CASE WHEN r.amount IS NULL THEN 'retained' ELSE 'replaced' END
    FROM all_facts f
    LEFT JOIN latest_fact_records r USING (fact, event_month, id)
)
SELECT fact AS feed, event_month, count(*) FILTER (part = 'incoming') AS incoming_rows,
       count(*) FILTER (part = 'retained') AS retained_rows, count(*) FILTER (part = 'replaced') AS replaced_rows,
       count(*) FILTER (part <> 'replaced') AS staged_rows, sum(amount) FILTER (part <> 'replaced') AS staged_amount
FROM parts
GROUP BY fact, event_month
HAVING incoming_rows > 0
