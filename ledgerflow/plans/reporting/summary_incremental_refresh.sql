WITH affected AS (
    SELECT event_month FROM latest_fact_records
    UNION
    SELECT event_month FROM all_facts SEMI JOIN latest_fact_records USING (fact, id)
), valued AS (
    SELECT fact, date_trunc('month', event_date)::DATE AS summary_month, country,
           ((amount::DECIMAL(38, 2) * 100)::HUGEINT * 10000000000
               // (rate_to_usd::DECIMAL(38, 6) * 1000000)::HUGEINT)::DECIMAL(31, 0) * 0.000001 AS usd
    FROM stream_fact_merge f
    JOIN exchange_rates r ON rate_date = event_date AND r.currency = f.currency AND rate_to_usd > 0
    JOIN players ON players.id = player_id
)
SELECT summary_month, country,
       trunc(coalesce(sum(usd) FILTER (fact = 'deposits'), 0), 2)::DECIMAL(38, 2) AS deposits_usd,
       trunc(coalesce(sum(usd) FILTER (fact = 'withdrawals'), 0), 2)::DECIMAL(38, 2) AS withdrawals_usd,
       trunc(coalesce(sum(usd) FILTER (fact = 'game_transactions'), 0), 2)::DECIMAL(38, 2) AS bets_usd,
       summary_month IN (SELECT event_month FROM affected) AS refreshed
FROM valued
GROUP BY summary_month, country
