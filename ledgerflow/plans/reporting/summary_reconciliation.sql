WITH totals AS (
    SELECT fact,
           (SELECT coalesce(sum(CASE t.fact WHEN 'deposits' THEN deposits_usd
                                            WHEN 'withdrawals' THEN withdrawals_usd ELSE bets_usd END), 0)
            FROM monthly_summary) AS summary_usd,
           (SELECT coalesce(sum(amount_usd), 0) FROM priced_facts f WHERE f.fact = t.fact) AS source_usd
    FROM (VALUES ('deposits'), ('withdrawals'), ('game_transactions')) AS t (fact)
)
SELECT *, source_usd - summary_usd AS difference_usd, abs(difference_usd) * 20000 <= abs(source_usd) AS reconciled
FROM totals
