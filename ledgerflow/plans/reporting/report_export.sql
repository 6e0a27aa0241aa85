WITH inside AS (
    SELECT *, greatest(min(summary_month) OVER (), DATE '2023-11-15') AS period_from,
           least(last_day(max(summary_month) OVER ()), DATE '2025-02-10') AS period_to
    FROM monthly_summary
    QUALIFY summary_month BETWEEN date_trunc('month', period_from) AND period_to
), buckets AS (
    SELECT 'month' AS dataset, summary_month::VARCHAR AS bucket, * FROM inside
    UNION ALL
    SELECT 'country', country, * FROM inside
)
SELECT dataset, bucket,
       (row_number() OVER (
           PARTITION BY dataset ORDER BY CASE dataset WHEN 'country' THEN sum(deposits_usd) END DESC, bucket
       ))::INTEGER AS list_position,
       period_from, period_to,
       sum(deposits_usd) AS deposits_usd, sum(withdrawals_usd) AS withdrawals_usd, sum(bets_usd) AS bets_usd
FROM buckets
GROUP BY dataset, bucket, period_from, period_to
