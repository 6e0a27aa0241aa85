WITH sent AS (
    SELECT rate_date, currency, arg_max(rate_to_usd, (batch_at, line)) AS new_rate
    FROM parsed_records
    WHERE valid AND feed = 'exchange_rates'
    GROUP BY rate_date, currency
), restated AS (
    SELECT fact, event_month, f.currency, (amount::DECIMAL(38, 2) * 100)::HUGEINT * 10000000000 AS scaled,
           scaled // (r.rate_to_usd::DECIMAL(38, 6) * 1000000)::HUGEINT AS old_millionths,
           scaled // (new_rate::DECIMAL(38, 6) * 1000000)::HUGEINT AS new_millionths
    FROM all_facts f
    JOIN sent ON sent.rate_date = event_date AND sent.currency = f.currency
    LEFT JOIN exchange_rates r ON r.rate_date = event_date AND r.currency = f.currency AND r.rate_to_usd > 0
    WHERE new_rate IS DISTINCT FROM r.rate_to_usd
)
SELECT fact, event_month, currency, count(*) AS affected_rows, count(*) - count(old_millionths) AS newly_priced_rows,
       (coalesce(sum(old_millionths), 0)::DECIMAL(31, 0) * 0.000001)::DECIMAL(38, 6) AS old_usd,
       (sum(new_millionths)::DECIMAL(31, 0) * 0.000001)::DECIMAL(38, 6) AS new_usd,
       new_usd - old_usd AS change_usd
FROM restated
GROUP BY fact, event_month, currency
