WITH medians AS (
    SELECT player_id, currency, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount,
           count(*) AS group_rows
    FROM deposits
    GROUP BY player_id, currency
)
SELECT id, player_id, deposit_date, currency, amount, median_amount, group_rows
FROM deposits
JOIN medians USING (player_id, currency)
WHERE group_rows >= 5 AND amount > 20 * median_amount::DECIMAL(38, 2)
