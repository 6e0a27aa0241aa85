SELECT fact, (loaded_on - event_date)::INTEGER AS delay_days, count(*) AS fact_rows,
       count(*) FILTER (date_trunc('month', loaded_on) <> event_month) AS other_month_rows,
       sum(count(*)) OVER (PARTITION BY fact ORDER BY delay_days) / sum(count(*)) OVER (PARTITION BY fact)
           AS covered_share
FROM (SELECT *, make_timestamp(epoch_us(loaded_at))::DATE AS loaded_on FROM all_facts)
GROUP BY fact, delay_days
