WITH booked AS (
    SELECT event_month, currency, sum(CASE fact WHEN 'deposits' THEN amount ELSE -amount END) AS net_amount,
           sum(CASE fact WHEN 'deposits' THEN amount_usd ELSE -amount_usd END) AS booked_usd
    FROM priced_facts
    WHERE fact <> 'game_transactions'
    GROUP BY event_month, currency
), closing AS (
    SELECT date_trunc('month', rate_date)::DATE AS event_month, currency,
           arg_max(rate_to_usd, rate_date) AS closing_rate
    FROM exchange_rates
    WHERE rate_to_usd > 0
    GROUP BY event_month, currency
)
SELECT *,
       (((net_amount * 100)::HUGEINT * 10000000000 // (closing_rate::DECIMAL(38, 6) * 1000000)::HUGEINT)::DECIMAL(31, 0)
           * 0.000001)::DECIMAL(38, 6) AS closing_usd,
       closing_usd - booked_usd AS revaluation_usd
FROM booked
JOIN closing USING (event_month, currency)
