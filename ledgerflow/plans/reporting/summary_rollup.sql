SELECT coalesce(in_month, in_quarter, in_year, 'ALL') AS period_label, coalesce(country, 'ALL') AS country,
       sum(deposits_usd) AS deposits_usd, sum(withdrawals_usd) AS withdrawals_usd, sum(bets_usd) AS bets_usd
FROM (
    SELECT *, strftime(summary_month, '%Y') AS in_year, in_year || '-Q' || quarter(summary_month) AS in_quarter,
           strftime(summary_month, '%Y-%m') AS in_month
    FROM monthly_summary
) labelled
GROUP BY ROLLUP (in_year, in_quarter, in_month), ROLLUP (labelled.country)
HAVING count(*) > 0
