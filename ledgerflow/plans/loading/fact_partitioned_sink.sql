SELECT fact, event_month, count(*) AS fact_rows, min(event_date) AS first_date, max(event_date) AS last_date,
       sum(amount) AS amount_sum
FROM all_facts
GROUP BY fact, event_month
