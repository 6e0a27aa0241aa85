-- The facts that have a rate. USD values are worked out in whole millionths, as DuckDB divides decimals inexactly.
SELECT f.*, r.rate_to_usd,
       (f.amount::DECIMAL(38, 2) * 100)::HUGEINT * 10000000000 // (r.rate_to_usd::DECIMAL(38, 6) * 1000000)::HUGEINT
           AS millionths,
       (millionths::DECIMAL(31, 0) * 0.000001)::DECIMAL(38, 6) AS amount_usd
FROM all_facts f
JOIN exchange_rates r ON r.rate_date = f.event_date AND r.currency = f.currency AND r.rate_to_usd > 0
