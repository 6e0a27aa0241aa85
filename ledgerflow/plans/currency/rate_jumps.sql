WITH applied AS (
    SELECT currency, rate_date, rate_to_usd, batch_at IS NOT NULL AS delivered
    FROM (
        SELECT * FROM exchange_rates WHERE rate_to_usd > 0
        UNION ALL BY NAME
        SELECT * FROM parsed_records WHERE valid AND feed = 'exchange_rates'
    )
    QUALIFY row_number() OVER (PARTITION BY currency, rate_date ORDER BY batch_at DESC NULLS LAST, line DESC) = 1
)
SELECT *, lag(rate_date) OVER history AS previous_date, lag(rate_to_usd) OVER history AS previous_rate
FROM applied
WINDOW history AS (PARTITION BY currency ORDER BY rate_date)
QUALIFY rate_to_usd > previous_rate::DECIMAL(30, 6) * 1.02 OR previous_rate > rate_to_usd::DECIMAL(30, 6) * 1.02
