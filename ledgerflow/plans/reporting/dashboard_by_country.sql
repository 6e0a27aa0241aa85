SELECT country, sum(deposits_usd) AS total_deposits_usd, sum(withdrawals_usd) AS total_withdrawals_usd,
       sum(bets_usd) AS total_bets_usd
FROM monthly_summary
WHERE summary_month <= DATE '2025-05-01'
GROUP BY country
