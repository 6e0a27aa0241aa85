SELECT fact, event_month, currency,
       count(*) FILTER (rate_date = event_date) AS exact_rows,
       count(*) FILTER (rate_date < event_date) AS carried_rows,
       count(*) FILTER (rate_date IS NULL) AS unpriced_rows,
       coalesce(sum(usd), 0) AS amount_usd,
       coalesce(sum(usd) FILTER (rate_date < event_date), 0) AS carried_usd
FROM (
    SELECT f.*, rate_date,
           ((amount::DECIMAL(38, 2) * 100)::HUGEINT * 10000000000
               // (rate_to_usd::DECIMAL(38, 6) * 1000000)::HUGEINT)::DECIMAL(31, 0) * 0.000001 AS usd
    FROM all_facts f
    ASOF LEFT JOIN (SELECT * FROM exchange_rates WHERE rate_to_usd > 0) r
        ON r.currency = f.currency AND event_date >= rate_date
)
GROUP BY fact, event_month, currency
