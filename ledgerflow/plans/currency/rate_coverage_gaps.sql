WITH calendar AS (
    SELECT currency,
           unnest((SELECT generate_series(min(event_date), max(event_date), INTERVAL 1 DAY) FROM all_facts))::DATE
               AS event_date
    FROM (SELECT DISTINCT currency FROM all_facts)
), unpriced AS (
    SELECT *, event_date - (row_number() OVER (PARTITION BY c.currency ORDER BY event_date))::INTEGER AS run
    FROM calendar c
    ANTI JOIN exchange_rates r ON rate_date = event_date AND r.currency = c.currency AND rate_to_usd > 0
)
SELECT currency, min(event_date) AS gap_from, max(event_date) AS gap_to, (gap_to - gap_from + 1)::INTEGER AS gap_days,
       count(amount) AS fact_rows, coalesce(sum(amount), 0) AS amount_sum
FROM unpriced
LEFT JOIN all_facts USING (currency, event_date)
GROUP BY currency, run
