SELECT feed, batch_at, count(*) AS source_rows, count(*) FILTER (NOT valid) AS invalid_rows,
       count(*) FILTER (valid) - count(DISTINCT id) FILTER (valid) AS repeated_rows,
       count(*) FILTER (valid AND event_date < today - 6) AS late_rows,
       count(*) FILTER (valid AND event_date > today) AS future_rows
FROM (SELECT *, make_timestamp(epoch_us(batch_at))::DATE AS today FROM fact_records)
GROUP BY feed, batch_at
