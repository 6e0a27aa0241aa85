SELECT * FROM parsed_records WHERE feed IN ('deposits', 'withdrawals', 'game_transactions')
