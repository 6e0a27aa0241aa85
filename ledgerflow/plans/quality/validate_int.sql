SELECT feed, batch_at, line, column_name, parsed, message
FROM checked_ids
WHERE feed IN ('deposits', 'withdrawals', 'game_transactions')
