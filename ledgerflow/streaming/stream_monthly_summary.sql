SELECT * FROM monthly_summary
