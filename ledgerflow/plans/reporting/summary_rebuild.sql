SELECT count(*) AS summary_rows, min(summary_month) AS period_from, max(summary_month) AS period_to
FROM monthly_summary
