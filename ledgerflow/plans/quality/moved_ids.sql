SELECT feed, batch_at, line, f.event_month AS stored_month, r.id, r.event_month AS incoming_month,
       count(*) AS stored_rows
FROM fact_records r
JOIN all_facts f ON f.fact = r.feed AND f.id = r.id AND f.event_month <> r.event_month
GROUP BY ALL
