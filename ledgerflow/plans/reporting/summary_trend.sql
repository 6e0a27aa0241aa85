WITH calendar AS (
    SELECT country,
           unnest((SELECT generate_series(period_from, period_to, INTERVAL 1 MONTH) FROM summary_rebuild))::DATE
               AS summary_month
    FROM (SELECT DISTINCT country FROM monthly_summary)
), series AS (
    SELECT country, summary_month, coalesce(deposits_usd - withdrawals_usd, 0) AS net_usd
    FROM calendar
    LEFT JOIN monthly_summary USING (country, summary_month)
)
SELECT *, net_usd - lag(net_usd) OVER history AS month_change_usd,
       net_usd - lag(net_usd, 12) OVER history AS year_change_usd,
       sum(net_usd) OVER (PARTITION BY country, year(summary_month) ORDER BY summary_month) AS year_to_date_usd
FROM series
WINDOW history AS (PARTITION BY country ORDER BY summary_month)
